SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM curated_sales
WHERE month IS NULL OR month < '2023-03-01'
