SELECT batch_path, dataset, lo, hi, count(*) AS n_objects, sum(size_bytes)::BIGINT AS size_bytes,
       max(modification_time) AS updated_at
FROM raw_objects
GROUP BY ALL
