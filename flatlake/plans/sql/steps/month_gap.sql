SELECT path, CASE WHEN length(lo) = 7 AND length(hi) = 7 THEN date_diff('month', lo_date, hi_date)::INTEGER END
       AS month_gap
FROM manifest_entries
