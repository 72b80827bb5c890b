-- The months after each monthly dataset's mark, through its source's newest.
SELECT dataset, coalesce([
           strftime(month, '%Y-%m')
           FOR month IN generate_series(mark_date + INTERVAL 1 MONTH, latest_date::TIMESTAMP, INTERVAL 1 MONTH)
       ], []) AS months
FROM source_positions
WHERE grain = 'month'
