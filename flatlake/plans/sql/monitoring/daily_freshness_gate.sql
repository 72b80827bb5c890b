SELECT dataset, latest, mark, (latest_date - mark_date)::INTEGER AS day_gap, coalesce(day_gap >= 1, true) AS has_new
FROM source_positions
WHERE grain = 'day'
