SELECT
    count(*) AS n,
    if(min(bedrooms) < max(bedrooms), regr_slope(price, bedrooms), NULL) AS slope,
    avg(price) - slope * avg(bedrooms) AS intercept,
    min(bedrooms)::DOUBLE AS x_min,
    max(bedrooms)::DOUBLE AS x_max
FROM clean
