SELECT dataset, month, path AS source_path, count(*) AS n_rows,
       (sum(count(*)) OVER (PARTITION BY dataset, month) - count(*))::BIGINT AS n_superseded,
       count(*) FILTER (region = 'Uncategorized') AS n_uncategorized
FROM extracted_sales
WHERE origin = 'documents' AND month IS NOT NULL
GROUP BY dataset, month, path, landed_at
QUALIFY row_number() OVER (PARTITION BY dataset, month ORDER BY landed_at DESC, path DESC) = 1
