SELECT s.record_id, p.record_id AS previous_record_id, date_diff('month', p.month, s.month)::INTEGER AS months_between,
       s.resale_price / p.resale_price AS price_ratio, pow(price_ratio, 12 / months_between) AS annual_ratio
FROM sized_sales s JOIN sized_sales p USING (town, street_name, block, flat_type, storey_range, floor_area_sqm)
WHERE p.month < s.month
QUALIFY row_number() OVER (PARTITION BY s.record_id ORDER BY p.month DESC, p.record_id DESC) = 1
