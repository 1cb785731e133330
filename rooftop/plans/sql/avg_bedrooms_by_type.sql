SELECT city, ptype, count(*) AS n, avg(bedrooms) AS avg_bedrooms FROM clean GROUP BY city, ptype
