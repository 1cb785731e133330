SELECT f.view_id, l.*
FROM views f
JOIN clean l ON l.city = coalesce(f.city, l.city) AND l.ptype = coalesce(f.ptype, l.ptype)
    AND l.price BETWEEN f.min_price AND f.max_price
