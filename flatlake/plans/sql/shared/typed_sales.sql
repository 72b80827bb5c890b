-- The source's sales with the month as a date (null unless valid) and the town classified.
SELECT s.* REPLACE (
           CASE WHEN regexp_full_match(s.month, '\d{4}-\d\d') AND s.month >= '0001'
                THEN try_cast(s.month || '-01' AS DATE) END AS month),
       s.month AS month_text,
       coalesce(t.maturity, 'Uncategorized') AS maturity,
       coalesce(t.region, 'Uncategorized') AS region,
       t.town IS NOT NULL AS is_known
FROM resale_raw s LEFT JOIN town_taxonomy t ON s.town = t.town
