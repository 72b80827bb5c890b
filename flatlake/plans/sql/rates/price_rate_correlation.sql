WITH cells AS (
    SELECT town, unnest(range(13))::INTEGER AS lag_months FROM town_taxonomy
), pairs AS (
    SELECT town, date_diff('month', r.month, s.month) AS lag_months, rate, psm, volume
    FROM (SELECT town, month, avg(psm) AS psm, count(*) AS volume FROM sized_sales GROUP BY ALL) s
    JOIN (SELECT date_trunc('month', day) AS month, avg(comp_3m_sora) AS rate FROM clean_rates GROUP BY ALL) r
        ON r.month BETWEEN s.month - INTERVAL 12 MONTH AND s.month
)
SELECT town, cells.lag_months, count(rate) AS n_months,
       CASE WHEN n_months >= 3 AND min(rate) < max(rate) AND min(psm) < max(psm) THEN corr(rate, psm) END AS price_corr,
       CASE WHEN n_months >= 3 AND min(rate) < max(rate) AND min(volume) < max(volume) THEN corr(rate, volume) END
           AS volume_corr
FROM cells LEFT JOIN pairs USING (town, lag_months)
GROUP BY town, cells.lag_months
