-- The rate records of the readable pages and the landed documents, with their numbers read.
SELECT * EXCLUDE (record),
       record ->> 'end_of_day' AS end_of_day,
       try_cast(record ->> 'sora' AS DOUBLE) AS sora,
       try_cast(record ->> 'sora_index' AS DOUBLE) AS sora_index,
       try_cast(record ->> 'comp_1m_sora' AS DOUBLE) AS comp_1m_sora,
       try_cast(record ->> 'comp_3m_sora' AS DOUBLE) AS comp_3m_sora,
       try_cast(record ->> 'comp_6m_sora' AS DOUBLE) AS comp_6m_sora,
       CASE WHEN regexp_full_match(end_of_day, '\d{4}-\d\d-\d\d') THEN try_cast(end_of_day AS DATE) END AS day,
       coalesce(end_of_day IS NOT NULL AND NOT (
           isnan(sora) OR isnan(sora_index) OR isnan(comp_1m_sora) OR isnan(comp_3m_sora) OR isnan(comp_6m_sora)
       ), false) AS is_complete
FROM (
    SELECT 'pages' AS origin, * FROM page_records WHERE kind = 'rates'
    UNION ALL BY NAME
    SELECT 'documents' AS origin, * FROM document_records WHERE kind = 'rates'
)
