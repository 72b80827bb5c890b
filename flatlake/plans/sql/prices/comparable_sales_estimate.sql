SELECT s.record_id, count(c.psm) AS n_comparables, avg(c.psm) * s.floor_area_sqm AS estimate
FROM sized_sales s
LEFT JOIN sized_sales c
    ON c.town = s.town AND c.street_name = s.street_name AND c.flat_type = s.flat_type
   AND c.month < s.month AND c.month >= s.month - INTERVAL 12 MONTH
   AND floor(c.floor_area_sqm) BETWEEN floor(s.floor_area_sqm) - 5 AND floor(s.floor_area_sqm) + 5
WHERE s.town IS NOT NULL AND s.street_name IS NOT NULL AND s.flat_type IS NOT NULL
GROUP BY s.record_id, s.floor_area_sqm
