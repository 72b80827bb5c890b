SELECT dataset, end_of_day, COLUMNS('sora') FROM fetched_rates ORDER BY end_of_day NULLS FIRST
