WITH prices AS (
    SELECT p.query_id, l.price AS seen
    FROM query_points p
    JOIN clean l
        ON l.city = p.city AND l.ptype = p.ptype AND l.area BETWEEN p.area - 20 AND p.area + 20
),
shapes AS (
    SELECT
        query_id, count(*) AS n, min(seen) AS a, max(seen) AS b,
        stddev_samp(seen) * pow(n, -0.2) AS h
    FROM prices
    GROUP BY query_id
    HAVING a < b
),
curves AS (
    SELECT
        query_id, grid_no, n, a, b, a + grid_no * (b - a) / 199 AS price,
        avg(exp(-pow((a + grid_no * (b - a) / 199 - seen) / h, 2) / 2) / (h * sqrt(2 * pi())))
            AS height
    FROM (SELECT *, unnest(range(200)) AS grid_no FROM shapes)
    JOIN prices USING (query_id)
    GROUP BY ALL
)
SELECT
    query_id, grid_no::INTEGER AS grid_no, price,
    if(height < 1e-100, 0, height) AS density, density * n * (b - a) / 15 AS scaled
FROM curves
