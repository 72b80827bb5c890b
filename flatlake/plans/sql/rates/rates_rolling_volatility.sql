SELECT s.dataset, s.day AS end_of_day, count(*)::INTEGER AS n_days, avg(w.sora) AS mean_sora, min(w.sora) AS min_sora,
       max(w.sora) AS max_sora, stddev_samp(w.sora) AS stddev_sora
FROM rate_series s JOIN rate_series w ON w.dataset = s.dataset AND w.day BETWEEN s.day - 29 AND s.day
GROUP BY ALL
