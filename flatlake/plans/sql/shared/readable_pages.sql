-- The readable attempts, and whether each is the one that counts for its page.
SELECT kind, page_size, page_id, pull_id, dataset, page_offset, fetched_at, records,
       try_cast(regexp_extract(answer ->> '$.result.total', '^(\d+)(\.0*)?$', 1) AS BIGINT) AS total,
       page_id = max(page_id) OVER (PARTITION BY kind, pull_id, page_offset) AS is_counted
FROM all_pages
WHERE records IS NOT NULL
