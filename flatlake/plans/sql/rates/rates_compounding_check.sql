SELECT s.dataset, s.day AS end_of_day, b.day AS start_day,
       (s.sora_index / b.sora_index - 1) * 36500 / (s.day - b.day) AS implied_3m, s.comp_3m_sora AS published_3m,
       abs(implied_3m - published_3m) > 0.05 AS suspect
FROM rate_series s JOIN rate_series b ON b.dataset = s.dataset AND b.day BETWEEN s.day - 98 AND s.day - 91
QUALIFY b.day = max(b.day) OVER (PARTITION BY s.dataset, s.day) AND b.sora_index > 0
