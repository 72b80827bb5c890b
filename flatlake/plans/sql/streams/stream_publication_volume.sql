SELECT window_start, region, count(*) AS n_published, count(*) FILTER (month IS NULL) AS n_bad_month,
       count(*) FILTER (published_at > month + INTERVAL '1 month 1 day 12 hours') AS n_late
FROM (SELECT *, published_at::DATE - unnest(range(7))::INTEGER AS window_start FROM typed_sales)
GROUP BY ALL
