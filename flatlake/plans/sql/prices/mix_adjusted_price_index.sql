WITH strata AS (
    SELECT town, flat_type, count(*) AS weight, avg(psm) AS base FROM sized_sales WHERE is_known AND sale_year = 2017
    GROUP BY ALL
), quarters AS (
    SELECT town, flat_type, region, date_trunc('quarter', month)::DATE AS quarter, avg(psm) AS psm FROM sized_sales
    GROUP BY ALL
)
SELECT region, quarter, count(*) AS n_strata, 100 * sum(weight * psm) / sum(weight * base) AS price_index
FROM quarters JOIN strata USING (town, flat_type)
GROUP BY ALL
