WITH kept AS (
    SELECT dataset, day, count(*) AS n
    FROM (SELECT DISTINCT dataset, end_of_day, day, COLUMNS('sora') FROM fetched_rates WHERE is_complete)
    GROUP BY ALL
)
SELECT dataset, n_records, n_incomplete, (n_records - n_incomplete - coalesce(sum(n), 0))::BIGINT AS n_duplicate,
       coalesce(sum(n), 0)::BIGINT AS n_kept, coalesce(sum(n) FILTER (day IS NULL), 0)::BIGINT AS n_bad_day,
       count(day) FILTER (n > 1) AS n_conflict_days
FROM (SELECT dataset, count(*) AS n_records, count(*) FILTER (NOT is_complete) AS n_incomplete FROM fetched_rates
GROUP BY ALL)
LEFT JOIN kept USING (dataset)
GROUP BY dataset, n_records, n_incomplete
