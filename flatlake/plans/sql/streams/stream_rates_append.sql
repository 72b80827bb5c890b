SELECT DISTINCT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT FROM landed_rates WHERE is_complete
