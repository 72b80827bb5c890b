SELECT day AS end_of_day, COLUMNS('sora')::FLOAT
FROM (SELECT DISTINCT end_of_day, day, COLUMNS('sora') FROM source_rates WHERE is_complete)
