SELECT
    ptype,
    count(*) FILTER (deal = 'louer') AS n_rent,
    count(*) FILTER (deal = 'vendre') AS n_sale,
    100 * n_rent / nullif(n_rent + n_sale, 0) AS pct_rent,
    100 * n_sale / nullif(n_rent + n_sale, 0) AS pct_sale,
    format('{:.1f}%', pct_rent) AS rent_label,
    format('{:.1f}%', pct_sale) AS sale_label
FROM clean
GROUP BY ptype
