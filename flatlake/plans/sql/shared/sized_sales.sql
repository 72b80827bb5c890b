-- The priced sales with a finite area above zero, and their price per square metre.
SELECT *, resale_price / floor_area_sqm AS psm
FROM priced_sales
WHERE isfinite(floor_area_sqm) AND floor_area_sqm > 0
