WITH prices AS (
    SELECT city, ptype, deal, price FROM clean
),
ranges AS (
    SELECT
        city, ptype, deal,
        min(price) - if(min(price) = max(price), 0.5, 0) AS a,
        max(price) + if(min(price) = max(price), 0.5, 0) AS b
    FROM prices
    GROUP BY city, ptype, deal
),
bins AS (
    SELECT
        city, ptype, deal, bin_no::INTEGER AS bin_no,
        a + (bin_no - 1) * (b - a) / 15 AS lo,
        if(bin_no = 15, b, a + bin_no * (b - a) / 15) AS hi
    FROM (SELECT *, unnest(range(1, 16)) AS bin_no FROM ranges)
)
SELECT
    city, ptype, deal, bin_no, lo, hi,
    count(*) FILTER (price >= lo AND (price < hi OR bin_no = 15)) AS n
FROM bins
JOIN prices USING (city, ptype, deal)
GROUP BY ALL
