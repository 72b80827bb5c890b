SELECT record_id, month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM curated_sales
