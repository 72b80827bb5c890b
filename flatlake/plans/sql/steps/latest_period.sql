SELECT dataset, max(day)::VARCHAR AS latest FROM fetched_rates GROUP BY dataset
