SELECT dataset, end_of_day, COLUMNS('sora') FROM fetched_rates
