WITH months AS (
    SELECT town, month, count(*) AS n_sales, avg(psm) AS mean_psm FROM sized_sales WHERE town IS NOT NULL GROUP BY ALL
)
SELECT m.*, m.mean_psm / last_month.mean_psm AS mom_ratio, m.mean_psm / last_year.mean_psm AS yoy_ratio
FROM months m
LEFT JOIN months last_month ON last_month.town = m.town AND last_month.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months last_year ON last_year.town = m.town AND last_year.month = m.month - INTERVAL 12 MONTH
