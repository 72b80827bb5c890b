-- The records of all readable pages that have a valid day and five finite numbers.
SELECT *
FROM extracted_rates
WHERE origin = 'pages' AND day IS NOT NULL
  AND isfinite(sora + sora_index + comp_1m_sora + comp_3m_sora + comp_6m_sora)
