SELECT
    city, ptype, count(*) AS n,
    avg(area) AS avg_area, avg(bedrooms) AS avg_bedrooms, avg(bathrooms) AS avg_bathrooms,
    if(n <= 5, 2, least(n // 5, 5))::INTEGER AS k
FROM clean
GROUP BY city, ptype
