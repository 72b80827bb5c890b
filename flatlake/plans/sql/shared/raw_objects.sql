-- The lake's objects that are, or lie in, a raw batch.
SELECT path, modification_time, size_bytes, part.batch_path, part.dataset, part.lo, part.hi
FROM (
    SELECT *, regexp_extract(
        path, '^(([^/]+)/raw/(\d{4}-\d\d(?:-\d\d)?)_(\d{4}-\d\d(?:-\d\d)?)\.json)(?:/|$)',
        ['batch_path', 'dataset', 'lo', 'hi']) AS part
    FROM lake_objects
)
WHERE length(part.lo) = length(part.hi)
  AND try_cast(left(part.lo || '-01', 10) AS DATE) IS NOT NULL
  AND try_cast(left(part.hi || '-01', 10) AS DATE) IS NOT NULL
