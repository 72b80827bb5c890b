SELECT dataset, mark, latest FROM source_positions WHERE grain = 'day' AND coalesce(latest > mark, true)
