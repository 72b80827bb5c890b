SELECT o.path AS object_path, modification_time AS landed_at,
       date_sub('second', modification_time, min(loaded_at)) AS delay_seconds
FROM raw_objects o
LEFT JOIN load_manifest m
    ON m.path = batch_path AND loaded_at BETWEEN modification_time AND modification_time + INTERVAL 1 HOUR
WHERE o.path IN (batch_path, batch_path || '/_SUCCESS')
GROUP BY o.path, modification_time
