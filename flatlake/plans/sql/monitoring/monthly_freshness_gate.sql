SELECT dataset, latest, mark, date_diff('month', mark_date, latest_date)::INTEGER AS month_gap,
       coalesce(month_gap >= 1, true) AS has_new
FROM source_positions
WHERE grain = 'month'
