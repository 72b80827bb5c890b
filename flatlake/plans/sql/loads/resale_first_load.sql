SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM extracted_sales
WHERE origin = 'snapshots' AND taken_on = (SELECT max(taken_on) FROM snapshot_lines)
  AND month_text IS DISTINCT FROM strftime(taken_on, '%Y-%m')
