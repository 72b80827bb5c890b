SELECT pull_id, min(month) AS lo, max(month) AS hi, count(*) AS n_rows
FROM (
    SELECT pull_id, nullif(regexp_extract(record ->> 'month', '^\d{4}-(0[1-9]|1[0-2])$'), '') AS month
    FROM page_records
    WHERE kind = 'resale' AND is_counted
)
GROUP BY pull_id
