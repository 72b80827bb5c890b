SELECT batch_path, dataset, curated_path,
       if(curated_path IN (SELECT path FROM lake_objects)
          OR curated_path || '/_SUCCESS' IN (SELECT path FROM lake_objects), 'load', 'transform') AS next_step
FROM (
    SELECT DISTINCT batch_path, dataset, dataset || '/transformed/' || lo || '_' || hi || '.parquet' AS curated_path
    FROM raw_objects
)
WHERE batch_path NOT IN (SELECT path FROM load_manifest)
