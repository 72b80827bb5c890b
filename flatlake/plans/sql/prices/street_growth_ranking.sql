SELECT *, (row_number() OVER (PARTITION BY town ORDER BY round(growth_ratio, 9) DESC, street_name))::INTEGER
       AS town_rank
FROM (
    SELECT town, street_name, median(psm) FILTER (sale_year = 2017) AS median_psm_2017,
           median(psm) FILTER (sale_year = 2022) AS median_psm_2022, median_psm_2022 / median_psm_2017 AS growth_ratio
    FROM sized_sales
    WHERE town IS NOT NULL AND street_name IS NOT NULL
    GROUP BY town, street_name
    HAVING count(*) FILTER (sale_year = 2017) >= 5 AND count(*) FILTER (sale_year = 2022) >= 5
)
