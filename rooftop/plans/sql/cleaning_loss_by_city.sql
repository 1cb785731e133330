SELECT
    city,
    count(*) AS n_raw,
    count(*) FILTER (is_clean) AS n_clean,
    count(*) FILTER (price IS NULL) AS n_bad_price,
    count(*) FILTER (area IS NULL) AS n_bad_area,
    count(*) FILTER (bedrooms IS NULL OR bathrooms IS NULL) AS n_bad_rooms,
    count(*) FILTER (title || city || district || posted || url || deal || ptype IS NULL)
        AS n_null_text,
    100 * (n_raw - n_clean) / n_raw AS pct_dropped
FROM typed
GROUP BY city
