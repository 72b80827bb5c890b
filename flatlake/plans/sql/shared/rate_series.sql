-- Each dataset's rates, one row per day.
SELECT dataset, day, sora, sora_index, comp_1m_sora, comp_3m_sora, comp_6m_sora
FROM usable_rates
QUALIFY row_number() OVER (PARTITION BY dataset, day ORDER BY page_id DESC, "position" DESC) = 1
