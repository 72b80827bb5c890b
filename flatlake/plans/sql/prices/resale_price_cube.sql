SELECT grouping(month) = 0 AS by_month, grouping(flat_model) = 0 AS by_flat_model,
       grouping(flat_type) = 0 AS by_flat_type,
       place_level, month, flat_model, flat_type, place,
       count(*) AS n_sales, min(price) AS min_price, avg(price) AS mean_price, max(price) AS max_price
FROM (
    SELECT *, unnest(['all', 'maturity', 'region', 'town']) AS place_level,
           unnest([NULL, maturity, region, town]) AS place
    FROM curated_sales
)
GROUP BY place_level, place, CUBE (month, flat_model, flat_type)
