WITH compared AS (
    SELECT l.*, count(other.price) AS n_comparables, avg(other.price) AS avg_comparable_price
    FROM (SELECT DISTINCT listing_id, city, ptype, deal, area FROM clean) l
    LEFT JOIN clean other ON other.city = l.city AND other.ptype = l.ptype AND other.deal = l.deal
        AND other.listing_id <> l.listing_id AND abs(other.area::BIGINT - l.area) <= 20
    GROUP BY ALL
)
SELECT
    listing_id, city, ptype, deal, area, price, n_comparables, avg_comparable_price,
    price / nullif(avg_comparable_price, 0) AS price_ratio
FROM clean
JOIN compared USING (listing_id, city, ptype, deal, area)
