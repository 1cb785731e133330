SELECT
    city, ptype, deal, feature,
    count(*) AS n,
    if(min(x) < max(x), regr_slope(price, x), NULL) AS slope,
    avg(price) - slope * avg(x) AS intercept
FROM clean UNPIVOT (x FOR feature IN (area, bedrooms, bathrooms))
GROUP BY city, ptype, deal, feature
