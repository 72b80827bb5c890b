SELECT record_id, town, street_name, flat_type, resale_price,
       max(resale_price) OVER (
           PARTITION BY town, street_name, flat_type ORDER BY published_at, record_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_high
FROM priced_sales
WHERE town IS NOT NULL AND street_name IS NOT NULL AND flat_type IS NOT NULL
QUALIFY previous_high IS NULL OR resale_price > previous_high
