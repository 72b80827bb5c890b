WITH standing AS (
    SELECT day, [sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora] AS numbers
    FROM source_rates
    WHERE day IS NOT NULL AND isfinite(sora + sora_index + comp_1m_sora + comp_3m_sora + comp_6m_sora)
    QUALIFY row_number() OVER (PARTITION BY day ORDER BY appeared DESC NULLS LAST, numbers DESC) = 1
), held AS (
    SELECT dataset, day, [sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora] AS numbers FROM rate_series
)
SELECT span.dataset, count(*) AS n_source_days,
       count(*) FILTER (h.numbers = s.numbers) AS n_current,
       count(*) FILTER (h.numbers <> s.numbers) AS n_outdated,
       count(*) FILTER (h.numbers IS NULL) AS n_missing,
       max(abs(h.numbers[1] - s.numbers[1])) AS max_sora_error
FROM (SELECT dataset, min(day) AS first_day, max(day) AS last_day FROM held GROUP BY ALL) span
JOIN standing s ON s.day BETWEEN first_day AND last_day
LEFT JOIN held h ON h.dataset = span.dataset AND h.day = s.day
GROUP BY ALL
