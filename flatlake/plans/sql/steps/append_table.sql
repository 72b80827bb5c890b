SELECT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT
FROM (
    SELECT DISTINCT fetched_at < TIMESTAMP '2023-01-01' AS is_early, dataset, end_of_day, day, COLUMNS('sora')
    FROM fetched_rates
    WHERE is_complete
)
