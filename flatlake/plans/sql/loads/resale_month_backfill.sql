SELECT month, CASE n_before WHEN 0 THEN 'added' WHEN n_after THEN 'kept' ELSE 'replaced' END AS action,
       n_before, n_after, mean_price
FROM (
    SELECT month,
           count(*) FILTER (month < DATE '2023-01-01' AND published_at <= TIMESTAMP '2023-01-02 12:00:00') AS n_before,
           count(*) AS n_after, avg(price) AS mean_price
    FROM curated_sales
    WHERE month < DATE '2023-03-01'
    GROUP BY month
)
