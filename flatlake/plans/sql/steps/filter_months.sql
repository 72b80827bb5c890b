SELECT * FROM resale_raw WHERE month IN ('2022-11', '2022-12', '2023-01', '2023-02')
