WITH first_run AS (
    SELECT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT
    FROM (
        SELECT DISTINCT dataset, end_of_day, day, COLUMNS('sora')
        FROM landed_rates
        WHERE is_complete AND landed_at < TIMESTAMP '2023-01-01'
    )
), second_run AS (
    SELECT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT
    FROM (SELECT DISTINCT dataset, end_of_day, day, COLUMNS('sora') FROM landed_rates WHERE is_complete)
)
FROM first_run
UNION ALL
FROM second_run s WHERE NOT EXISTS (FROM first_run f WHERE f IS NOT DISTINCT FROM s)
