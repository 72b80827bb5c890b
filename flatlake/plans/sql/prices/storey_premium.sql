SELECT region, storey_range, count(*) AS n_sales, avg(ratio) AS mean_ratio
FROM (
    SELECT region, storey_range, psm / avg(psm) OVER peers AS ratio
    FROM sized_sales
    WHERE town IS NOT NULL AND street_name IS NOT NULL AND block IS NOT NULL AND flat_type IS NOT NULL
      AND regexp_full_match(storey_range, '\d\d TO \d\d') AND storey_range[:2] <= storey_range[7:]
    WINDOW peers AS (PARTITION BY town, street_name, block, flat_type, sale_year)
    QUALIFY min(storey_range) OVER peers < max(storey_range) OVER peers
)
GROUP BY ALL
