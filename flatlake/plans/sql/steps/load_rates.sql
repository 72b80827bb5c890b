SELECT day AS end_of_day, COLUMNS('sora')::FLOAT
FROM (SELECT DISTINCT end_of_day, day, COLUMNS('sora') FROM landed_rates WHERE is_complete)
WHERE day IS NULL OR day <= '2023-03-20'
