SELECT dataset, max(mark) AS mark, max(loaded_at) AS last_loaded_at, count(*) AS n_batches,
       coalesce(sum(n_rows), 0)::BIGINT AS n_rows_loaded
FROM (
    SELECT dataset, path, max(hi) FILTER (hi_date IS NOT NULL) AS mark, max(loaded_at) AS loaded_at,
           first(n_rows ORDER BY loaded_at DESC, n_rows DESC NULLS LAST) AS n_rows
    FROM manifest_entries
    GROUP BY dataset, path
)
GROUP BY dataset
