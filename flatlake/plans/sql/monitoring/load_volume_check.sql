WITH loads AS (
    SELECT DISTINCT dataset, length(lo) AS width, path, n_rows,
           n_rows / (1 + date_diff(CASE width WHEN 7 THEN 'month' ELSE 'day' END, lo_date, hi_date)) AS rows_per_period
    FROM manifest_entries
    WHERE length(lo) = length(hi) AND lo_date <= hi_date AND n_rows >= 0
)
SELECT dataset, path, n_rows, rows_per_period,
       median(rows_per_period) OVER (PARTITION BY dataset, width) AS usual_rows_per_period,
       CASE WHEN rows_per_period > 2 * usual_rows_per_period THEN 'high'
            WHEN 2 * rows_per_period < usual_rows_per_period THEN 'low'
            ELSE 'usual' END AS verdict
FROM loads
