WITH first_run AS (
    SELECT *, 1 AS run_no
    FROM extracted_sales
    WHERE origin = 'snapshots' AND taken_on = (SELECT min(taken_on) FROM snapshot_lines)
      AND month_text IS DISTINCT FROM strftime(taken_on, '%Y-%m')
), second_run AS (
    SELECT *, 2 AS run_no
    FROM extracted_sales
    WHERE origin = 'pages' AND month > (SELECT max(month) FROM first_run) AND month <> DATE '2023-03-01'
)
SELECT month, region, maturity, run_no, count(*) AS n_sales, avg(resale_price) AS mean_price
FROM (FROM first_run UNION ALL FROM second_run)
GROUP BY ALL
