SELECT city, ptype, count(*) AS n, avg(area) AS avg_area FROM clean GROUP BY city, ptype
