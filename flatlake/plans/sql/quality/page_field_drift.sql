WITH objects AS (
    SELECT kind, record, count(*) OVER (PARTITION BY kind) AS n_records FROM page_records
    WHERE json_type(record) = 'OBJECT'
), fields AS (
    SELECT kind, n_records, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS type
    FROM objects
)
SELECT kind, field_name, n_records - count(*) AS n_absent, count(*) FILTER (type = 'NULL') AS n_null,
       count(*) FILTER (type = 'VARCHAR') AS n_string,
       count(*) FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS n_number,
       count(*) FILTER (type IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS n_other
FROM fields
GROUP BY kind, field_name, n_records
