-- The sales with a valid month and a finite price above zero.
SELECT *, year(month)::INTEGER AS sale_year
FROM typed_sales
WHERE month IS NOT NULL AND isfinite(resale_price) AND resale_price > 0
