-- Every attempt at a page of either kind. Its records are null unless it is readable.
SELECT * EXCLUDE (body),
       CASE WHEN http_status = 200 AND json_valid(body) THEN body::JSON END AS answer,
       CASE WHEN json_type(answer, '$.result.records') = 'ARRAY'
            THEN json_extract(answer, '$.result.records[*]') END AS records
FROM (
    SELECT 'resale' AS kind, 500 AS page_size, * FROM resale_pages
    UNION ALL BY NAME
    SELECT 'rates' AS kind, 100 AS page_size, * FROM rate_pages
)
