SELECT kind, dataset, count(*) AS n_requests,
       count(*) FILTER (http_status IS NULL) AS n_timeouts,
       count(*) FILTER (http_status <> 200) AS n_http_errors,
       count(*) FILTER (http_status = 200 AND records IS NULL) AS n_garbled,
       count(*) FILTER (is_first) AS n_pages,
       count(*) FILTER (is_first AND records IS NULL AND arrived) AS n_pages_saved,
       count(*) FILTER (is_first AND NOT arrived) AS n_pages_lost
FROM (
    SELECT *, page_id = min(page_id) OVER page AS is_first, bool_or(records IS NOT NULL) OVER page AS arrived
    FROM all_pages
    WINDOW page AS (PARTITION BY kind, dataset, pull_id, page_offset)
)
GROUP BY ALL
