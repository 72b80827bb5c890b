SELECT page_id, total, "position",
       record ->> '_id' AS _id, record ->> 'month' AS month, record ->> 'town' AS town,
       record ->> 'flat_type' AS flat_type, record ->> 'block' AS block, record ->> 'street_name' AS street_name,
       record ->> 'storey_range' AS storey_range, try_cast(record ->> 'floor_area_sqm' AS DOUBLE) AS floor_area_sqm,
       record ->> 'flat_model' AS flat_model,
       try_cast(record ->> 'lease_commence_date' AS DOUBLE) AS lease_commence_date,
       record ->> 'remaining_lease' AS remaining_lease, try_cast(record ->> 'resale_price' AS DOUBLE) AS resale_price
FROM page_records
WHERE kind = 'resale'
