WITH members AS (
    SELECT r.request_id, r.area, r.bedrooms, r.bathrooms, s.city, s.ptype
    FROM valuations r
    LEFT JOIN (SELECT DISTINCT city, ptype FROM clean) s
        ON r.is_valid AND lower(s.ptype) = lower(r.ptype) AND contains(lower(s.city), lower(r.city))
)
SELECT
    r.request_id, count(l.price) AS n_similar,
    min(l.price) AS min_price, avg(l.price) AS avg_price, max(l.price) AS max_price
FROM members r
LEFT JOIN clean l ON l.city = r.city AND l.ptype = r.ptype
    AND l.area BETWEEN r.area - 20 AND r.area + 20
    AND l.bedrooms BETWEEN r.bedrooms - 1 AND r.bedrooms + 1
    AND l.bathrooms BETWEEN r.bathrooms - 1 AND r.bathrooms + 1
GROUP BY r.request_id
