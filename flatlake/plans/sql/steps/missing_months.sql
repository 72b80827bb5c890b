SELECT dataset, unnest(months) AS month FROM months_to_fetch
