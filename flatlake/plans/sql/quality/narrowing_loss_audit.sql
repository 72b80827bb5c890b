WITH numbers AS (
    -- A row of nulls counts nowhere, but gives every column a row also in an empty table.
    SELECT 'resale_raw' AS table_name, *
    FROM (
        SELECT floor_area_sqm, lease_commence_date::DOUBLE AS lease_commence_date, resale_price FROM resale_raw
        UNION ALL BY NAME SELECT NULL AS resale_price
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'rates_raw', *
    FROM (SELECT COLUMNS('sora') FROM rates_raw UNION ALL BY NAME SELECT NULL AS sora)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), errors AS (
    SELECT *, if(isfinite(value), value, NULL) AS number,
           abs(number - if(column_name = 'lease_commence_date', try_cast(number AS INTEGER)::DOUBLE,
                           try_cast(number AS FLOAT)::DOUBLE)) AS error
    FROM numbers
)
SELECT table_name, column_name, count(number) AS n_values, count(number) - count(error) AS n_overflow,
       count(*) FILTER (error > 0) AS n_changed, coalesce(max(error), 0) AS max_abs_error
FROM errors
GROUP BY ALL
