SELECT * FROM resale_raw WHERE month IS DISTINCT FROM '2023-03'
