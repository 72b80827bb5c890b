-- The archived data lines that have exactly eleven CSV fields, as text.
SELECT taken_on, f[1] AS month, f[2] AS town, f[3] AS flat_type, f[4] AS block, f[5] AS street_name,
       f[6] AS storey_range, f[7] AS floor_area_sqm, f[8] AS flat_model, f[9] AS lease_commence_date,
       f[10] AS remaining_lease, f[11] AS resale_price
FROM (
    SELECT taken_on, [
        nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS f
    FROM snapshot_lines
    WHERE line_no <> 1
)
WHERE len(f) = 11
