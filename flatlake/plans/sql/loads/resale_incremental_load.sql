SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM extracted_sales
WHERE origin = 'pages' AND month <> DATE '2023-03-01'
