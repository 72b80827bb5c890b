WITH bands AS (
    SELECT *, unnest(range(0, 1000001, 50000))::INTEGER AS band_start
    FROM (SELECT DISTINCT sale_year, region FROM priced_sales)
), counts AS (
    SELECT sale_year, region, least(floor(resale_price / 50000), 20)::INTEGER * 50000 AS band_start, count(*) AS n
    FROM priced_sales
    GROUP BY ALL
)
SELECT *, n_sales / sum(n_sales) OVER place AS share,
       sum(n_sales) OVER (place ORDER BY band_start) / sum(n_sales) OVER place AS cumulative_share
FROM (SELECT bands.*, coalesce(n, 0) AS n_sales FROM bands LEFT JOIN counts USING (sale_year, region, band_start))
WINDOW place AS (PARTITION BY sale_year, region)
