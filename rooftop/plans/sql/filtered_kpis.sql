SELECT
    f.request_id, count(l.price) AS n,
    avg(l.price) AS avg_price, avg(l.area) AS avg_area, avg(l.bedrooms) AS avg_bedrooms
FROM filters f
LEFT JOIN clean l ON l.city = coalesce(f.city, l.city) AND l.ptype = coalesce(f.ptype, l.ptype)
    AND l.price BETWEEN f.min_price AND f.max_price
GROUP BY f.request_id
