SELECT month, count(*) AS n_sales, count(*) FILTER (published_at > loaded_at) AS n_late, n_late / n_sales AS late_share,
       (max(published_at::DATE - loaded_at::DATE) FILTER (published_at > loaded_at))::INTEGER AS max_days_late
FROM (SELECT *, month + INTERVAL '1 month 1 day 12 hours' AS loaded_at FROM typed_sales WHERE month IS NOT NULL)
GROUP BY month
