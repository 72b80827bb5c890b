SELECT dataset, latest_path, landed_mark, loaded_mark, landed_mark IS NOT DISTINCT FROM loaded_mark AS agrees
FROM (
    SELECT dataset, batch_path AS latest_path, hi AS landed_mark
    FROM raw_objects
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY modification_time DESC, batch_path DESC) = 1
)
FULL JOIN (
    SELECT dataset, max(hi) FILTER (hi_date IS NOT NULL) AS loaded_mark FROM manifest_entries GROUP BY dataset
) USING (dataset)
