SELECT record_id, floor_area_sqm, lease_commence_date, resale_price FROM curated_sales
