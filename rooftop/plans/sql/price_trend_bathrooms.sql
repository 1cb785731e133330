SELECT
    count(*) AS n,
    if(min(bathrooms) < max(bathrooms), regr_slope(price, bathrooms), NULL) AS slope,
    avg(price) - slope * avg(bathrooms) AS intercept,
    min(bathrooms)::DOUBLE AS x_min,
    max(bathrooms)::DOUBLE AS x_max
FROM clean
