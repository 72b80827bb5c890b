SELECT month, region, maturity,
       count(*) AS n_sales, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM curated_sales
GROUP BY ALL
