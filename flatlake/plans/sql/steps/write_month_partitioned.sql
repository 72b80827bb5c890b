SELECT month, count(*) AS n_rows FROM typed_sales GROUP BY month
