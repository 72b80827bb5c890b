SELECT dataset, day AS end_of_day, COLUMNS('sora')::FLOAT, page_id
FROM usable_rates
QUALIFY row_number() OVER (PARTITION BY dataset, day ORDER BY fetched_at DESC, page_id DESC, "position" DESC) = 1
