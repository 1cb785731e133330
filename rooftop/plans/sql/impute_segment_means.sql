WITH filled AS (
    SELECT
        *,
        coalesce(area, trunc(avg(area) OVER segment)::INTEGER) AS new_area,
        coalesce(bedrooms, avg(bedrooms) OVER segment) AS new_bedrooms,
        coalesce(bathrooms, avg(bathrooms) OVER segment) AS new_bathrooms
    FROM typed
    WHERE price IS NOT NULL AND city IS NOT NULL AND ptype IS NOT NULL
    WINDOW segment AS (PARTITION BY city, ptype)
)
SELECT
    listing_id, city, ptype, price,
    new_area AS area, new_bedrooms AS bedrooms, new_bathrooms AS bathrooms,
    (list_count([new_area, new_bedrooms, new_bathrooms])
        - list_count([filled.area, filled.bedrooms, filled.bathrooms]))::INTEGER AS n_filled
FROM filled
