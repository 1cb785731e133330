SELECT deal, count(*) AS n, avg(price) AS avg_price, format('{:,.2f}MAD', avg_price) AS label
FROM clean
GROUP BY deal
