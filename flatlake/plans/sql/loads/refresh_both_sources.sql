WITH first_call AS (
    SELECT 'resale' AS dataset, left(max(month)::VARCHAR, 7) AS mark, count(*) AS n_extracted, count(*) AS n_table
    FROM typed_sales
    WHERE month_text IS DISTINCT FROM '2023-03'
    UNION ALL
    SELECT 'rates', max(day)::VARCHAR, count(*),
           count(DISTINCT (end_of_day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora)) FILTER (is_complete)
    FROM source_rates
)
SELECT 1 AS call_no, dataset, 'full' AS action, mark, n_extracted, n_table FROM first_call
UNION ALL
SELECT 2, dataset, if(mark IS NULL, 'full', 'skipped'), mark, if(mark IS NULL, n_extracted, 0), n_table FROM first_call
