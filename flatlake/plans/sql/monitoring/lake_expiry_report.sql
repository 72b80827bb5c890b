SELECT split_part(path, '/', 1) AS dataset, count(*) AS n_objects, count(*) FILTER (expired) AS n_expired,
       sum(if(expired, size_bytes, 0))::BIGINT AS bytes_expired, sum(if(expired, 0, size_bytes))::BIGINT AS bytes_kept,
       coalesce(bool_and(expired) FILTER (is_raw), false) AS mark_lost
FROM (
    SELECT *, modification_time + INTERVAL 30 DAY <= TIMESTAMP '2023-04-02 12:00:00' AS expired,
           path IN (SELECT path FROM raw_objects) AS is_raw
    FROM lake_objects
)
GROUP BY ALL
