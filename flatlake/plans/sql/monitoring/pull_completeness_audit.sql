WITH counted AS (
    SELECT kind, pull_id, page_offset, total, len(records) AS n FROM readable_pages WHERE is_counted
), pulls AS (
    SELECT *
    FROM (SELECT kind, pull_id, page_size, count(*) AS n_requests FROM all_pages GROUP BY ALL)
    LEFT JOIN (
        SELECT kind, pull_id, max(total) FILTER (page_offset = 0) AS total, sum(n) AS n_records FROM counted
        GROUP BY ALL
    ) USING (kind, pull_id)
)
SELECT kind, pull_id, expected.total, n_requests, coalesce(n_records, 0)::BIGINT AS n_records,
       count(*) FILTER (n IS NULL) AS n_missing_pages,
       count(*) FILTER (expected.total IS NOT NULL AND n <> least(page_size, expected.total - page_offset))
           AS n_wrong_length,
       expected.total IS NOT NULL AND n_missing_pages = 0 AND n_wrong_length = 0 AS complete
FROM (SELECT *, unnest(range(0, greatest(total, 1), page_size)) AS page_offset FROM pulls) expected
LEFT JOIN counted USING (kind, pull_id, page_offset)
GROUP BY kind, pull_id, expected.total, n_requests, n_records
