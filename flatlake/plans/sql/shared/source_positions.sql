-- Each probed dataset's newest period at its source, and its mark.
SELECT dataset, grain, probed_at,
       CASE WHEN length(newest) = width AND regexp_full_match(newest, '\d{4}-\d\d(-\d\d)?')
            THEN try_cast(left(newest || '-01', 10) AS DATE) END AS latest_date,
       left(latest_date::VARCHAR, width) AS latest,
       mark_date,
       left(mark_date::VARCHAR, width) AS mark
FROM (
    SELECT *, CASE grain WHEN 'month' THEN 7 ELSE 10 END AS width,
           json_extract_string(CASE WHEN json_valid(body) THEN body END,
                               '$.result.records[0].' || CASE grain WHEN 'month' THEN 'month' ELSE 'end_of_day' END)
                                   AS newest
    FROM feed_probes
    WHERE grain IN ('month', 'day')
)
LEFT JOIN (
    SELECT dataset, length(hi) AS width, max(hi_date) AS mark_date FROM manifest_entries GROUP BY ALL
) USING (dataset, width)
