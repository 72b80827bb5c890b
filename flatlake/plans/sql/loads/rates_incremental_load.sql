WITH marks AS (
    SELECT max(day) FILTER (fetched_at < TIMESTAMP '2023-01-01') AS mark, max(day) AS latest FROM fetched_rates
), first_run AS (
    SELECT day AS end_of_day, COLUMNS('sora')::FLOAT
    FROM (
        SELECT DISTINCT end_of_day, day, COLUMNS('sora')
        FROM fetched_rates
        WHERE is_complete AND fetched_at < TIMESTAMP '2023-01-01'
    )
), second_run AS (
    SELECT day AS end_of_day, COLUMNS('sora')::FLOAT
    FROM (
        SELECT DISTINCT end_of_day, day, COLUMNS('sora')
        FROM fetched_rates
        WHERE is_complete AND (SELECT mark IS NULL OR (latest > mark AND day >= mark) FROM marks)
    )
)
SELECT *, 1 AS run_no FROM first_run
UNION ALL
SELECT *, 2 FROM second_run s WHERE NOT EXISTS (FROM first_run f WHERE f IS NOT DISTINCT FROM s)
