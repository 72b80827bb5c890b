SELECT town, sale_year,
       (row_number() OVER (PARTITION BY town, sale_year ORDER BY resale_price DESC, record_id))::INTEGER AS price_rank,
       record_id, flat_type, block, street_name, resale_price
FROM priced_sales
WHERE town IS NOT NULL
QUALIFY price_rank <= 10
