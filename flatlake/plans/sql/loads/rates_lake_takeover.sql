WITH marks AS (
    SELECT dataset, regexp_extract(max({landed_at: r.landed_at, path: r.path}).path, '_(\d{4}-\d\d-\d\d)\.json$', 1) AS hi,
           try_cast(hi AS DATE) AS mark
    FROM (SELECT DISTINCT dataset FROM raw_batches WHERE kind = 'rates') LEFT JOIN landed_rates r USING (dataset)
    GROUP BY dataset
), restored AS (
    SELECT dataset, day, [sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora]::FLOAT[] AS numbers
    FROM (SELECT DISTINCT dataset, end_of_day, day, COLUMNS('sora') FROM landed_rates WHERE is_complete)
), extracted AS (
    SELECT dataset, end_of_day, day, [sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora] AS numbers
    FROM marks JOIN source_rates ON mark IS NULL OR day >= mark
    WHERE mark IS NULL OR mark < (SELECT max(day) FROM source_rates)
), appended AS (
    SELECT DISTINCT * FROM extracted e
    WHERE end_of_day IS NOT NULL AND len([x FOR x IN numbers IF NOT isnan(x)]) = 5 AND NOT EXISTS (
        SELECT 1 FROM restored r
        WHERE r.dataset = e.dataset AND r.day IS NOT DISTINCT FROM e.day AND r.numbers = e.numbers::FLOAT[])
)
SELECT dataset, CASE WHEN mark IS NOT NULL THEN hi END AS found_mark,
       (SELECT count(*) FROM restored WHERE dataset = marks.dataset) AS n_restored,
       (SELECT count(*) FROM extracted WHERE dataset = marks.dataset) AS n_extracted,
       (SELECT count(*) FROM appended WHERE dataset = marks.dataset) AS n_appended
FROM marks
