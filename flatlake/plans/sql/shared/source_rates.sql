-- The source's rate records, with their valid day and whether they are complete.
SELECT end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora,
       CASE WHEN regexp_full_match("timestamp", '-?\d+') THEN try_cast("timestamp" AS BIGINT) END AS appeared,
       CASE WHEN regexp_full_match(end_of_day, '\d{4}-\d\d-\d\d') THEN try_cast(end_of_day AS DATE) END AS day,
       coalesce(end_of_day IS NOT NULL AND NOT (
           isnan(sora) OR isnan(sora_index) OR isnan(comp_1m_sora) OR isnan(comp_3m_sora) OR isnan(comp_6m_sora)
       ), false) AS is_complete
FROM rates_raw
