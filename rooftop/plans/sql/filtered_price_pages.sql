SELECT
    f.request_id,
    row_number() OVER (PARTITION BY f.request_id ORDER BY l.price, l.listing_id) AS row_no,
    l.listing_id, l.price
FROM filters f
JOIN clean l ON l.city = coalesce(f.city, l.city) AND l.ptype = coalesce(f.ptype, l.ptype)
    AND l.price BETWEEN f.min_price AND f.max_price
QUALIFY row_no BETWEEN 10 * f.page_no + 1 AND 10 * f.page_no + 10
