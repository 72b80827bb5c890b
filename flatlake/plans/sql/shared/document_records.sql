-- The data rows of the landed documents that fit their columns, as JSON objects.
SELECT kind, dataset, path, landed_at, to_json(map(names, cells)) AS record
FROM (
    SELECT * EXCLUDE (body), json_extract_string(body, '$.columns[*]') AS names,
           json_extract(unnest(json_extract(body, '$.data[*]')), '$[*]') AS cells
    FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM raw_batches)
)
WHERE len(names) = len(cells)
