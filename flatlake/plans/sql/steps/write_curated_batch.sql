SELECT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT
FROM (SELECT DISTINCT dataset, end_of_day, day, COLUMNS('sora') FROM fetched_rates WHERE is_complete)
