SELECT regexp_replace(path, '/raw/([^/]*)\.json$', '/transformed/\1.parquet') AS curated_path,
       month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM extracted_sales
WHERE origin = 'documents'
