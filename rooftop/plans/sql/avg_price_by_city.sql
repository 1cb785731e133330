SELECT city, count(*) AS n, avg(price) AS avg_price FROM clean GROUP BY city
