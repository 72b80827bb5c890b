SELECT dataset, last(batch_path ORDER BY modification_time, batch_path) AS latest_path FROM raw_objects GROUP BY dataset
