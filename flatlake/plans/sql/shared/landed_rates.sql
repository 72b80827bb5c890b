-- The rate records of the landed documents.
SELECT * FROM extracted_rates WHERE origin = 'documents'
