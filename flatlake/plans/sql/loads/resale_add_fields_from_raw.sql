SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region,
       [try_cast(x AS BIGINT) FOR x IN [try_cast(source_id AS DECIMAL(38, 18))] IF x % 1 = 0][1] AS source_id,
       estate_code
FROM extracted_sales
WHERE origin = 'pages' AND month < '2023-03-01'
