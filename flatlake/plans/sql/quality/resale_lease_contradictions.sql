WITH texts AS (
    SELECT *, regexp_extract(lower(remaining_lease), '^ *(\d\d?)(?: years?(?: (\d\d?) months?)?)? *$', ['y', 'm'])
           AS lease
    FROM typed_sales
    WHERE month IS NOT NULL
), leases AS (
    SELECT month,
           12 * try_cast(lease.y AS INTEGER) + coalesce(try_cast(lease.m AS INTEGER), 0) AS stated,
           CASE WHEN lease_commence_date BETWEEN 1900 AND year(month) THEN lease_commence_date END AS lease_year,
           abs(stated - date_diff('month', month, make_date(lease_year + 99, 1, 1)))::INTEGER AS months_off
    FROM texts
)
SELECT month, count(*) AS n_sales, count(months_off) AS n_checked,
       count(*) FILTER (months_off > 24) AS n_contradicting, max(months_off) AS max_months_off
FROM leases
GROUP BY month
