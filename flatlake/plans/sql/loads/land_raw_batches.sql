WITH records AS (
    SELECT dataset, pull_id, json_keys(record) AS names,
           nullif(regexp_extract(record ->> 'month', '^\d{4}-(0[1-9]|1[0-2])$'), '') AS month
    FROM page_records
    WHERE kind = 'resale' AND is_counted
), pulls AS (
    SELECT dataset || '/raw/' || min(month) || '_' || max(month) || '.json' AS path, pull_id,
           min(month) AS lo, max(month) AS hi, count(*) AS n_rows,
           array_to_string(list_sort(list_distinct(flatten(list(DISTINCT names)))), ',') AS column_names
    FROM records
    GROUP BY dataset, pull_id
)
FROM pulls
WHERE path IS NOT NULL
QUALIFY pull_id = max(pull_id) OVER (PARTITION BY path)
