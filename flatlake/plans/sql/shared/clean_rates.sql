-- The distinct rate records with a valid day and five finite numbers.
SELECT DISTINCT day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
FROM source_rates
WHERE day IS NOT NULL AND isfinite(sora + sora_index + comp_1m_sora + comp_3m_sora + comp_6m_sora)
