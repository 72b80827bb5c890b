SELECT date_trunc('month', day)::DATE AS month, count(DISTINCT day) AS n_days, count(*) AS n_records,
       avg(sora::FLOAT) AS mean_sora, avg(comp_1m_sora::FLOAT) AS mean_comp_1m,
       avg(comp_3m_sora::FLOAT) AS mean_comp_3m, avg(comp_6m_sora::FLOAT) AS mean_comp_6m
FROM clean_rates
GROUP BY ALL
