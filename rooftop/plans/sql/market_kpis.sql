SELECT
    count(*) AS n,
    avg(price) AS avg_price,
    avg(area) AS avg_area,
    avg(bedrooms) AS avg_bedrooms,
    floor(avg_price + 0.5) AS shown_price,
    floor(avg_bedrooms * 10 + 0.5) / 10 AS shown_bedrooms,
    floor(avg_area + 0.5)::BIGINT || ' m²' AS area_label
FROM clean
