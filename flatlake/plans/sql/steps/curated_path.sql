SELECT path, regexp_replace(path, '/raw/([^/]*)\.json$', '/transformed/\1.parquet') AS curated_path FROM load_manifest
