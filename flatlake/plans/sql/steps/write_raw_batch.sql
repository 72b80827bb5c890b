SELECT * EXCLUDE (record_id, published_at) FROM resale_raw
