-- The documents without the lines of recurring templates, under the default settings.
WITH lines AS (
    SELECT text, unnest(pieces) AS line, generate_subscripts(pieces, 1) AS line_no
    FROM (SELECT DISTINCT text, string_split(text, chr(10)) AS pieces FROM documents)
),
routed AS (
    SELECT line, count(DISTINCT text) AS n,
        list_transform(
            regexp_extract_all(line, '[^\x20\x09-\x0D]+'),
            lambda token: if(regexp_matches(token, '[0-9@/]'), '<*>', token)
        ) AS tokens
    FROM lines GROUP BY line
),
cells AS (
    SELECT line, place, token,
        sum(n) OVER (PARTITION BY n_tokens, head, place, token) AS support
    FROM (
        SELECT line, n, len(tokens) AS n_tokens, tokens[:2] AS head,
            unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
        FROM routed
    )
),
levels AS (
    SELECT line, list(support ORDER BY support DESC)[ceil(count(*) * 0.6)::INT] AS level
    FROM cells GROUP BY line
),
templates AS (
    SELECT line, string_agg(if(2 * support < level, '<*>', token), ' ' ORDER BY place) AS general,
        if(regexp_matches(general, '\pL'), general, line) AS template
    FROM cells JOIN levels USING (line) GROUP BY line
),
verdicts AS (
    SELECT text, line, line_no,
        template IS NOT NULL AND count(DISTINCT text) OVER (PARTITION BY template) >= 5 AS recurs
    FROM lines LEFT JOIN templates USING (line)
),
shortened AS (
    SELECT text, count(*) FILTER (recurs) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT recurs), '') AS rest
    FROM verdicts GROUP BY text HAVING n_dropped > 0
)
SELECT
    d.* REPLACE (coalesce(s.rest, d.text) AS text, coalesce(length(s.rest), d.n_chars) AS n_chars),
    coalesce(s.n_dropped, 0) AS n_dropped_lines
FROM documents d LEFT JOIN shortened s ON d.text = s.text
