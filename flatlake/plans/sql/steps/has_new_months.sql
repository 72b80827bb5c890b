SELECT dataset, mark, latest FROM source_positions WHERE grain = 'month' AND coalesce(latest > mark, true)
