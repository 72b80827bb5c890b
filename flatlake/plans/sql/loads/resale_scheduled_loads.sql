WITH runs AS (
    SELECT unnest(['2022-11-02', '2022-11-03', '2023-01-02', '2023-02-02', '2023-03-02']::DATE[]) AS run_day
), seen AS (
    SELECT run_day, record_id, month
    FROM runs LEFT JOIN typed_sales
        ON published_at <= run_day + INTERVAL 12 HOUR AND month_text IS DISTINCT FROM strftime(run_day, '%Y-%m')
), marks AS (
    SELECT run_day, max(max(month)) OVER (ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM seen
    GROUP BY run_day
)
SELECT marks.run_day,
       CASE WHEN count(record_id) = 0 THEN 'skipped' WHEN mark IS NULL THEN 'full' ELSE 'incremental' END AS action,
       left(min(month)::VARCHAR, 7) AS lo, left(max(month)::VARCHAR, 7) AS hi,
       count(record_id) AS n_loaded,
       (sum(count(record_id)) OVER (ORDER BY marks.run_day))::BIGINT AS n_table
FROM marks LEFT JOIN seen ON seen.run_day = marks.run_day AND (mark IS NULL OR month > mark)
GROUP BY marks.run_day, mark
