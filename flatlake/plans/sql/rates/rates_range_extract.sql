SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY day, page_id, "position") AS row_no, day AS end_of_day,
       CASE WHEN isfinite(COLUMNS('.*sora.*')) THEN COLUMNS('.*sora.*') END AS "\0"
FROM fetched_rates
WHERE day BETWEEN DATE '2022-07-01' AND DATE '2023-01-31'
