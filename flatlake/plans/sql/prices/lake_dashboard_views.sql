WITH selected AS (
    SELECT 'overview' AS view_name, region AS group_value, * FROM curated_sales
    UNION ALL
    SELECT 'family', flat_model, * FROM curated_sales
    WHERE month BETWEEN '2021-01-01' AND '2022-12-01' AND maturity = 'Mature' AND flat_type IN ('4 ROOM', '5 ROOM')
    UNION ALL
    SELECT 'budget', town, * FROM curated_sales
    WHERE month >= '2022-07-01' AND resale_price BETWEEN 100000 AND 450000 AND floor_area_sqm BETWEEN 60 AND 120
), prices AS (
    SELECT view_name, month, group_value, count(*) AS n_sales, avg(price) AS mean_price
    FROM selected WHERE month IS NOT NULL GROUP BY ALL
), rates AS (
    SELECT date_trunc('month', day)::DATE AS month, avg(sora::FLOAT) AS mean_sora,
           avg(comp_1m_sora::FLOAT) AS mean_comp_1m, avg(comp_3m_sora::FLOAT) AS mean_comp_3m,
           avg(comp_6m_sora::FLOAT) AS mean_comp_6m
    FROM clean_rates GROUP BY ALL
)
SELECT * FROM prices LEFT JOIN rates USING (month)
