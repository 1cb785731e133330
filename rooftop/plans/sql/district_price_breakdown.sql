SELECT
    CASE WHEN district IS NULL THEN 'city' WHEN ptype IS NULL THEN 'district' ELSE 'type' END
        AS grain,
    deal, city, district, ptype,
    count(*) AS n, avg(price) AS avg_price, avg(area) AS avg_area,
    sum(price) FILTER (area > 0) / sum(area) FILTER (area > 0) AS price_per_m2
FROM clean
GROUP BY deal, city, ROLLUP (district, ptype)
