SELECT feature, x, price, count(*) AS n
FROM clean UNPIVOT (x FOR feature IN (area, bedrooms, bathrooms))
GROUP BY feature, x, price
