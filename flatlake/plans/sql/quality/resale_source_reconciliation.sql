WITH deliveries AS (
    SELECT try_cast(record ->> '_id' AS BIGINT) AS record_id, count(*) AS n
    FROM page_records
    WHERE kind = 'resale' AND is_counted
    GROUP BY ALL
)
SELECT (month || '-01')::DATE AS month, count(record_id) AS n_source, count(record_id) FILTER (n IS NULL) AS n_missing,
       count(*) FILTER (n = 1) AS n_once, count(*) FILTER (n > 1) AS n_repeated
FROM (SELECT DISTINCT unnest(asked_months) AS month FROM resale_pages)
LEFT JOIN resale_raw USING (month)
LEFT JOIN deliveries USING (record_id)
WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])')
GROUP BY ALL
