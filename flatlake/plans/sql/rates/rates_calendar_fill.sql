SELECT c.dataset, calendar_day, day AS rate_day, (calendar_day - day)::INTEGER AS age_days, sora, comp_3m_sora
FROM (
    SELECT dataset, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_day
    FROM rate_series
    GROUP BY dataset
) c
ASOF JOIN rate_series s ON s.dataset = c.dataset AND calendar_day >= day
