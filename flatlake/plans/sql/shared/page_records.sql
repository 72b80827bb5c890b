-- The records of the readable pages, as JSON, with their position from 0.
SELECT * EXCLUDE (records), unnest(records) AS record, (generate_subscripts(records, 1) - 1)::INTEGER AS "position"
FROM readable_pages
