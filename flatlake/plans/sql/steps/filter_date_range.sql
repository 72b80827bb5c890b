SELECT dataset, end_of_day, COLUMNS('sora') FROM fetched_rates WHERE day BETWEEN DATE '2017-01-01' AND DATE '2023-02-28'
