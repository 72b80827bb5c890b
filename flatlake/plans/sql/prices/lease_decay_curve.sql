SELECT maturity, months_left // 60 * 5 AS band_years, count(*) AS n_sales, avg(months_left) AS mean_months_left,
       median(psm) AS median_psm
FROM (
    SELECT maturity, psm,
           regexp_extract(trim(remaining_lease, ' '), '(?i)^(\d\d?)(?: years?(?: (\d\d?) months?)?)?$', ['y', 'm'])
               AS lease,
           12 * try_cast(lease['y'] AS INTEGER) + coalesce(try_cast(lease['m'] AS INTEGER), 0) AS months_left
    FROM sized_sales
)
GROUP BY ALL
