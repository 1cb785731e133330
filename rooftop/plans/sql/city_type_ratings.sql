SELECT
    city, ptype, count(*) AS n_ratings,
    avg(price / 1e6) AS avg_rating, min(price / 1e6) AS min_rating, max(price / 1e6) AS max_rating,
    (row_number() OVER (PARTITION BY city ORDER BY avg(price) DESC, ptype))::INTEGER AS rank_no
FROM clean
GROUP BY city, ptype
