SELECT min(record_id) AS first_record_id, month, town, resale_price, count(*) AS n_copies,
       count(DISTINCT published_at) AS n_publications
FROM resale_raw
GROUP BY month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price
HAVING count(*) > 1
