WITH delivered AS (
    SELECT dataset, pull_id, record ->> '_id' AS id, record ->> 'month' AS month_text
    FROM page_records WHERE kind = 'resale' AND is_counted
), sound AS (
    SELECT dataset, pull_id, true AS is_sound
    FROM readable_pages LEFT JOIN (SELECT *, 1 AS one FROM delivered) USING (dataset, pull_id)
    WHERE kind = 'resale' AND is_counted AND page_offset = 0
    GROUP BY dataset, pull_id, total
    HAVING count(one) = total AND count(DISTINCT id) = total
), asked AS (
    SELECT dataset, month_text, try_cast(month_text || '-01' AS DATE) AS month, max(pull_id) FILTER (is_sound) AS pull_id
    FROM (SELECT dataset, pull_id, unnest(asked_months) AS month_text FROM resale_pages)
    LEFT JOIN sound USING (dataset, pull_id)
    WHERE regexp_full_match(month_text, '\d{4}-(0[1-9]|1[0-2])') AND month_text >= '0001' AND month_text < '2023-03'
    GROUP BY ALL
), runs AS (
    SELECT *, count(pull_id) OVER so_far = date_diff('month', min(month) OVER so_far, month) + 1 AS is_unbroken
    FROM asked
    WINDOW so_far AS (PARTITION BY dataset ORDER BY month)
)
SELECT dataset, month, pull_id, coalesce(n, 0) AS n_published,
       max(month_text) FILTER (is_unbroken) OVER (PARTITION BY dataset) AS mark
FROM runs
LEFT JOIN (SELECT dataset, pull_id, month_text, count(*) AS n FROM delivered GROUP BY ALL) USING (dataset, pull_id, month_text)
