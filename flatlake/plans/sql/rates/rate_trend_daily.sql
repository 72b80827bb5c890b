SELECT day AS end_of_day, count(*) AS n_records,
       avg(sora::FLOAT) AS mean_sora, avg(comp_1m_sora::FLOAT) AS mean_comp_1m,
       avg(comp_3m_sora::FLOAT) AS mean_comp_3m, avg(comp_6m_sora::FLOAT) AS mean_comp_6m
FROM clean_rates
WHERE day BETWEEN DATE '2017-01-01' AND DATE '2023-02-28'
GROUP BY day
