SELECT
    b.request_id, count(l.price) AS n_matches,
    min(l.price) AS min_price, avg(l.price) AS avg_price, max(l.price) AS max_price
FROM (SELECT DISTINCT * FROM recommendation_requests) b
LEFT JOIN clean l ON l.city = b.city AND l.bedrooms >= b.min_bedrooms
    AND l.price <= b.budget AND NOT isnan(b.budget)
GROUP BY b.request_id
