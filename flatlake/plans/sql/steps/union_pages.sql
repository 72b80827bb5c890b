SELECT page_id, pull_id, dataset, array_to_string(asked_months, ',') AS asked_months, page_offset, fetched_at,
       http_status,
       'resale' AS kind, 500 AS page_size
FROM resale_pages
UNION ALL BY NAME
SELECT * EXCLUDE (body), 'rates' AS kind, 100 AS page_size FROM rate_pages
