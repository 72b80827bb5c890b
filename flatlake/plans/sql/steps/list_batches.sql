SELECT path AS batch_path, dataset, regexp_extract(path, '/([\d-]+)_[\d-]+\.json$', 1) AS lo,
       regexp_extract(path, '_([\d-]+)\.json$', 1) AS hi, 1::BIGINT AS n_objects
FROM raw_batches
