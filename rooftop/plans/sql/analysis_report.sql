WITH shares AS (
    SELECT
        '' AS city, label,
        100 * count(*) FILTER (deal = 'louer') / nullif(count(deal), 0) AS pct_rent,
        100 * count(*) FILTER (deal = 'vendre') / nullif(count(deal), 0) AS pct_sale
    FROM unnest(['maisons', 'appartements', 'villa&riad']) AS charted(label)
    LEFT JOIN clean ON ptype = label AND deal IN ('louer', 'vendre')
    GROUP BY label
),
trends AS (
    SELECT
        '' AS city, label,
        if(min(x) < max(x), regr_slope(price, x), NULL) AS trend_slope,
        avg(price) - trend_slope * avg(x) AS trend_intercept
    FROM unnest(['area', 'bedrooms', 'bathrooms']) AS charted(label)
    LEFT JOIN (FROM clean UNPIVOT (x FOR label IN (area, bedrooms, bathrooms))) USING (label)
    GROUP BY label
),
sizes AS (
    SELECT city, ptype AS label, avg(bedrooms) AS avg_bedrooms, avg(area) AS avg_area
    FROM clean
    WHERE city IN ('Casablanca', 'Tanger', 'Marrakech', 'Rabat', 'Agadir', 'Essaouira', 'Ifrane')
    GROUP BY city, ptype
)
SELECT 'price_by_deal' AS measure, '' AS city, deal AS label, avg(price) AS figure
FROM clean GROUP BY deal
UNION ALL SELECT 'price_by_type', '', ptype, avg(price) FROM clean GROUP BY ptype
UNION ALL SELECT 'price_by_city', '', city, avg(price) FROM clean GROUP BY city
UNION ALL SELECT 'pct_rent', city, label, pct_rent FROM shares
UNION ALL SELECT 'pct_sale', city, label, pct_sale FROM shares
UNION ALL SELECT 'trend_slope', city, label, trend_slope FROM trends
UNION ALL SELECT 'trend_intercept', city, label, trend_intercept FROM trends
UNION ALL SELECT 'avg_bedrooms', city, label, avg_bedrooms FROM sizes
UNION ALL SELECT 'avg_area', city, label, avg_area FROM sizes
