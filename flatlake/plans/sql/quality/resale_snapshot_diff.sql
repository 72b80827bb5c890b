SELECT *, CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed' ELSE 'recounted' END AS change
FROM (
    SELECT * EXCLUDE (taken_on),
           count(*) FILTER (taken_on = (SELECT min(taken_on) FROM snapshot_lines)) AS n_old,
           count(*) FILTER (taken_on = (SELECT max(taken_on) FROM snapshot_lines)) AS n_new
    FROM snapshot_sales
    GROUP BY ALL
)
WHERE n_old <> n_new
