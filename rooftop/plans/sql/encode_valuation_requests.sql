WITH coded AS (
    SELECT
        r.*, c.code IS NOT NULL AND t.code IS NOT NULL AS is_known,
        coalesce(c.code, (SELECT count(DISTINCT city) FROM clean)) AS city_idx,
        coalesce(t.code, (SELECT count(DISTINCT ptype) FROM clean)) AS ptype_idx
    FROM valuations r
    LEFT JOIN codes c ON c.column_name = 'city' AND c.label = r.city
    LEFT JOIN codes t ON t.column_name = 'ptype' AND t.label = r.ptype
)
SELECT
    request_id, city_idx, ptype_idx, is_known,
    CASE WHEN isfinite(area) THEN [area, city_idx, ptype_idx] END AS basic_features,
    CASE WHEN isfinite(area) AND isfinite(bedrooms) AND isfinite(bathrooms)
        THEN [area, bedrooms, bathrooms, city_idx, ptype_idx]
    END AS clustered_features
FROM coded
