SELECT m.town, m.street_name, m.month, m.n_sales, count(*) AS n_sales_12m, median(psm) AS median_psm_12m
FROM (SELECT town, street_name, month, count(*) AS n_sales FROM sized_sales GROUP BY ALL) m
JOIN sized_sales s
    ON s.town = m.town AND s.street_name = m.street_name AND s.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY ALL
