SELECT
    listing_id, city, ptype, area, bedrooms, bathrooms,
    if(min(area) OVER segment = max(area) OVER segment, 0,
        (area - avg(area) OVER segment)
            / stddev_samp(area) OVER segment) AS z_area,
    if(min(bedrooms) OVER segment = max(bedrooms) OVER segment, 0,
        (bedrooms - avg(bedrooms) OVER segment)
            / stddev_samp(bedrooms) OVER segment) AS z_bedrooms,
    if(min(bathrooms) OVER segment = max(bathrooms) OVER segment, 0,
        (bathrooms - avg(bathrooms) OVER segment)
            / stddev_samp(bathrooms) OVER segment) AS z_bathrooms
FROM clean
WINDOW segment AS (PARTITION BY city, ptype)
