-- The rate records of the counted pages.
SELECT * FROM extracted_rates WHERE origin = 'pages' AND is_counted
