SELECT record_id, strftime(published_at, '%Y-%m') AS open_month FROM resale_raw
