SELECT dataset, end_of_day, day FROM fetched_rates
