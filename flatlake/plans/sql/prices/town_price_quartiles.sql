SELECT sale_year, town, flat_type, count(*) AS n_sales, quantile_cont(resale_price, 0.25) AS p25,
       quantile_cont(resale_price, 0.5) AS median, quantile_cont(resale_price, 0.75) AS p75
FROM priced_sales
GROUP BY ALL
