WITH cells AS (
    SELECT column_name, value, count(*) AS n,
           column_name NOT IN ('floor_area_sqm', 'lease_commence_date', 'resale_price') AS is_text
    FROM (
        -- Adding zero turns a negative zero into the plain one.
        SELECT * EXCLUDE (record_id, published_at) REPLACE (
            (floor_area_sqm + 0.0)::VARCHAR AS floor_area_sqm, lease_commence_date::VARCHAR AS lease_commence_date,
            (resale_price + 0.0)::VARCHAR AS resale_price)
        FROM resale_raw
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, value
    UNION ALL
    -- Every column has a row, also in an empty table.
    SELECT column_name, NULL, 0, NULL FROM (DESCRIBE SELECT * EXCLUDE (record_id, published_at) FROM resale_raw)
)
SELECT column_name, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
       sum(if(if(is_text, trim(value, ' ') = '', value LIKE '%nan'), n, 0))::BIGINT AS n_blank,
       count(value) AS n_distinct, max(if(value IS NULL, 0, n)) AS top_count,
       (max(length(value)) FILTER (is_text))::INTEGER AS max_length
FROM cells
GROUP BY column_name
