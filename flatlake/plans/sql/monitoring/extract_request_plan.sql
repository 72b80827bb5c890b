SELECT dataset,
       CASE WHEN mark IS NULL THEN 'full' WHEN latest IS NULL THEN 'probe_failed'
            WHEN latest <= mark OR len(wanted) = 0 THEN 'skip' ELSE 'incremental' END AS action,
       CASE WHEN action = 'incremental' THEN coalesce(len(wanted), latest_date - mark_date + 1)::INTEGER END
           AS n_periods,
       CASE WHEN action <> 'incremental' THEN NULL
            WHEN grain = 'month' THEN json_object('month', wanted)::VARCHAR
            ELSE mark || ',' || latest END AS request_filter
FROM (
    SELECT *, [month FOR month IN months IF month <> strftime(probed_at, '%Y-%m')] AS wanted
    FROM source_positions LEFT JOIN months_to_fetch USING (dataset)
)
