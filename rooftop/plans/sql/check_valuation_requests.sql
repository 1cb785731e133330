WITH counted AS (
    SELECT
        r.request_id, r.city, r.ptype, r.is_valid,
        coalesce(sum(s.n) FILTER (s.city = r.city AND s.ptype = r.ptype), 0)::BIGINT AS n_exact,
        coalesce(sum(s.n), 0)::BIGINT AS n_loose,
        count(DISTINCT s.city) AS n_cities
    FROM valuations r
    LEFT JOIN (SELECT city, ptype, count(*) AS n FROM clean GROUP BY ALL) s
        ON r.is_valid AND lower(s.ptype) = lower(r.ptype) AND contains(lower(s.city), lower(r.city))
    GROUP BY ALL
)
SELECT
    request_id,
    CASE WHEN NOT is_valid THEN 'invalid' WHEN n_loose = 0 THEN 'no_data' ELSE 'ok' END AS status,
    n_exact, n_loose, n_cities,
    CASE WHEN status = 'no_data' THEN concat(
        'No data available for ', ptype, ' in ', city, '. Available property types: ',
        (SELECT string_agg(DISTINCT ptype, ', ' ORDER BY ptype) FROM clean)
    ) END AS message
FROM counted
