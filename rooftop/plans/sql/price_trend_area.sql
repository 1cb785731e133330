SELECT
    count(*) AS n,
    if(min(area) < max(area), regr_slope(price, area), NULL) AS slope,
    avg(price) - slope * avg(area) AS intercept,
    min(area)::DOUBLE AS x_min,
    max(area)::DOUBLE AS x_max
FROM clean
