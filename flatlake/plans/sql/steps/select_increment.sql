SELECT * FROM resale_raw WHERE regexp_full_match(month, '\d{4}-(0[1-9]|1[0-2])') AND month > '2022-10'
       AND month <> '2023-03'
