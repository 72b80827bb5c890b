SELECT path, CASE WHEN length(lo) = 10 AND length(hi) = 10 THEN (hi_date - lo_date)::INTEGER END AS day_gap
FROM manifest_entries
