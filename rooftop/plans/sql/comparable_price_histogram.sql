WITH prices AS (
    SELECT p.request_id, l.price
    FROM valuations p
    JOIN clean l
        ON l.city = p.city AND l.ptype = p.ptype AND l.area BETWEEN p.area - 20 AND p.area + 20
),
ranges AS (
    SELECT
        request_id,
        min(price) - if(min(price) = max(price), 0.5, 0) AS a,
        max(price) + if(min(price) = max(price), 0.5, 0) AS b
    FROM prices
    GROUP BY request_id
),
bins AS (
    SELECT
        request_id, bin_no::INTEGER AS bin_no,
        a + (bin_no - 1) * (b - a) / 15 AS lo,
        if(bin_no = 15, b, a + bin_no * (b - a) / 15) AS hi
    FROM (SELECT *, unnest(range(1, 16)) AS bin_no FROM ranges)
)
SELECT
    request_id, bin_no, lo, hi,
    count(*) FILTER (price >= lo AND (price < hi OR bin_no = 15)) AS n
FROM bins
JOIN prices USING (request_id)
GROUP BY ALL
