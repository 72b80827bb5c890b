WITH seen AS (
    SELECT run_day, source_rates.*
    FROM (SELECT DATE '2022-12-30' + unnest(range(8))::INTEGER AS run_day)
    LEFT JOIN source_rates ON appeared <= epoch(run_day)
), marks AS (
    SELECT run_day, max(day) AS mark, lag(max(day)) OVER (ORDER BY run_day) AS earlier FROM seen GROUP BY run_day
), extracted AS (
    SELECT seen.*
    FROM seen JOIN marks USING (run_day)
    WHERE appeared IS NOT NULL AND (earlier IS NULL OR (mark > earlier AND day >= earlier))
), appended AS (
    SELECT run_day
    FROM (
        SELECT run_day, day, COLUMNS('sora')::FLOAT
        FROM (SELECT DISTINCT run_day, end_of_day, day, COLUMNS('sora') FROM extracted WHERE is_complete)
    )
    QUALIFY run_day = min(run_day) OVER (PARTITION BY day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora)
)
SELECT run_day,
       CASE WHEN earlier IS NULL THEN 'full' WHEN marks.mark > earlier THEN 'incremental' ELSE 'skipped' END AS action,
       mark::VARCHAR AS mark,
       (SELECT count(*) FROM extracted WHERE extracted.run_day = marks.run_day) AS n_extracted,
       (SELECT count(*) FROM appended WHERE appended.run_day = marks.run_day) AS n_appended,
       (SELECT count(*) FROM appended WHERE appended.run_day <= marks.run_day) AS n_table
FROM marks
