SELECT p.query_id, l.*
FROM query_points p
JOIN clean l
    ON l.city = p.city AND l.ptype = p.ptype AND l.area BETWEEN p.area - 20 AND p.area + 20
