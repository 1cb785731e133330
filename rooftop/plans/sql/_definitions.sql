-- Definitions that every specification can use.
WITH scraped AS (
    SELECT NULL::BIGINT AS feed_id, NULL::TIMESTAMPTZ AS scraped_at, * FROM listings_raw
    UNION ALL BY NAME
    SELECT DISTINCT * FROM listing_feed
),
numbers AS (
    SELECT *, list_transform(
        [regexp_replace(price, '[^0-9.]', '', 'g'), bedrooms, bathrooms, replace(area, ' m²', '')],
        lambda text: CASE
            WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                AND isfinite(try_cast(text AS DOUBLE))
            THEN try_cast(text AS DOUBLE) + 0
        END
    ) AS number
    FROM scraped
),
parsed AS (
    SELECT
        feed_id, scraped_at, listing_id, title, number[1] AS price, city, district, posted,
        number[2] AS bedrooms, number[3] AS bathrooms,
        try_cast(trunc(number[4]) AS INTEGER) AS area,
        url, deal, if(ptype = 'villa & riad', 'villa&riad', ptype) AS ptype,
        {'price': numbers.price, 'bedrooms': numbers.bedrooms, 'bathrooms': numbers.bathrooms,
         'area': numbers.area, 'ptype': numbers.ptype} AS raw
    FROM numbers
),
judged AS (
    SELECT *, title || city || district || posted || url || deal || ptype IS NOT NULL
        AND price IS NOT NULL AND bedrooms IS NOT NULL AND bathrooms IS NOT NULL
        AND area IS NOT NULL AS is_clean
    FROM parsed
),
typed AS (SELECT * EXCLUDE (feed_id, scraped_at) FROM judged WHERE feed_id IS NULL),
clean AS (SELECT * EXCLUDE (raw, is_clean) FROM typed WHERE is_clean),
clean_feed AS (SELECT * EXCLUDE (raw, is_clean) FROM judged WHERE is_clean AND feed_id IS NOT NULL),
codes AS (
    SELECT
        column_name, label,
        (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, label) - 1)::DOUBLE
            AS code,
        count(*) AS n
    FROM clean UNPIVOT (label FOR column_name IN (city, district, deal, ptype))
    GROUP BY column_name, label
),
searchable AS (
    SELECT *, lower(concat_ws(
        ' ', title, ptype, city, district, area,
        regexp_replace(concat_ws(' ', bedrooms, bathrooms, price), '\.0\b', '', 'g')
    )) AS shown
    FROM clean
),
views AS (
    SELECT * REPLACE (
        nullif(city, '') AS city, nullif(ptype, '') AS ptype,
        if(NOT isnan(min_price), min_price, 0) AS min_price,
        if(NOT isnan(max_price) AND max_price <> 0, max_price, 'Infinity') AS max_price,
        coalesce(page_no, 0)::BIGINT AS page_no
    ), list_filter(string_split(lower(coalesce(search_text, '')), ' '), lambda w: w <> '') AS words
    FROM dashboard_views
),
filters AS (
    SELECT DISTINCT * REPLACE (
        nullif(city, '') AS city, nullif(ptype, '') AS ptype,
        if(NOT isnan(min_price), min_price, 0) AS min_price,
        if(NOT isnan(max_price) AND max_price <> 0, max_price, 'Infinity') AS max_price,
        coalesce(page_no, 0)::BIGINT AS page_no
    )
    FROM filter_requests
),
valuations AS (
    SELECT DISTINCT *, coalesce(
        city <> '' AND ptype <> ''
            AND isfinite(area) AND isfinite(bedrooms) AND isfinite(bathrooms),
        false
    ) AS is_valid
    FROM valuation_requests
)
