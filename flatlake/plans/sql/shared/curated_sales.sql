-- The source's sales as the table stores them, and their stored price where it is finite.
SELECT *, CASE WHEN isfinite(resale_price) THEN resale_price END AS price
FROM (
    SELECT * REPLACE (
        coalesce(try_cast(floor_area_sqm AS FLOAT), (floor_area_sqm * 'inf'::DOUBLE)::FLOAT) AS floor_area_sqm,
        try_cast(lease_commence_date AS INTEGER) AS lease_commence_date,
        coalesce(try_cast(resale_price AS FLOAT), (resale_price * 'inf'::DOUBLE)::FLOAT) AS resale_price)
    FROM typed_sales
)
