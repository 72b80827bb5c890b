SELECT regexp_replace(path, '/raw/([^/]*)\.json$', '/transformed/\1.parquet') AS curated_path,
       day AS end_of_day, COLUMNS('sora')::FLOAT
FROM (SELECT DISTINCT path, end_of_day, day, COLUMNS('sora') FROM landed_rates WHERE is_complete)
