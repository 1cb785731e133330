WITH matches AS (
    SELECT
        f.view_id, f.page_no, coalesce(f.sort_desc, false) AS falling, l AS listing,
        CASE f.sort_by
            WHEN 'title' THEN l.title WHEN 'ptype' THEN l.ptype
            WHEN 'city' THEN l.city WHEN 'district' THEN l.district
        END AS text,
        CASE
            WHEN text IS NOT NULL THEN 0 WHEN f.sort_by = 'area' THEN l.area
            WHEN f.sort_by = 'bedrooms' THEN l.bedrooms
            WHEN f.sort_by = 'bathrooms' THEN l.bathrooms
            ELSE l.price
        END AS number
    FROM views f
    JOIN searchable l ON l.city = coalesce(f.city, l.city) AND l.ptype = coalesce(f.ptype, l.ptype)
        AND l.price BETWEEN f.min_price AND f.max_price
    WHERE len(list_filter(f.words, lambda word: NOT contains(l.shown, word))) = 0
)
SELECT
    view_id,
    row_number() OVER (
        PARTITION BY view_id
        ORDER BY if(falling, (text, number), NULL) DESC, text, number, listing
    ) AS row_no,
    count(*) OVER (PARTITION BY view_id) AS n_matches,
    listing.* EXCLUDE (shown)
FROM matches
QUALIFY row_no BETWEEN 10 * page_no + 1 AND 10 * page_no + 10
