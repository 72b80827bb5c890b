-- The loan rate that each clean day sets.
SELECT day, 1 + avg(comp_3m_sora) AS annual_rate, greatest(annual_rate / 1200, 0.0001) AS r
FROM clean_rates
GROUP BY day
