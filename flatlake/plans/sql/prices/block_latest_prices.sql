SELECT town, street_name, block, flat_type, count(*) AS n_sales, min(month) AS first_month, max(month) AS last_month,
       min(resale_price) AS min_price, max(resale_price) AS max_price,
       last(resale_price ORDER BY month, published_at, record_id) AS last_price,
       last(storey_range ORDER BY month, published_at, record_id) AS last_storey_range
FROM priced_sales
WHERE town IS NOT NULL AND street_name IS NOT NULL AND block IS NOT NULL
GROUP BY ALL
