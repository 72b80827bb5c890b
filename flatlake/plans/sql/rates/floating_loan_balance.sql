WITH RECURSIVE months AS (
    SELECT month, r
    FROM (
        SELECT unnest(generate_series(date_trunc('month', min(day)), DATE '2023-02-01', INTERVAL 1 MONTH))::DATE
               AS month
        FROM daily_loan_rates
    )
    ASOF JOIN daily_loan_rates ON month > day
), loans AS (
    SELECT record_id, month AS due, 0 AS n_payments, 0::DOUBLE AS rate, 0::DOUBLE AS last_payment,
           0::DOUBLE AS interest_paid, 0.75 * resale_price AS balance
    FROM priced_sales
    UNION ALL
    SELECT record_id, (due + INTERVAL 1 MONTH)::DATE, n_payments + 1, if(n_payments % 3 = 0, r, rate) AS new_rate,
           if(n_payments % 3 = 0, balance * r / (1 - pow(1 + r, n_payments - 300)), last_payment) AS payment,
           interest_paid + balance * new_rate, if(n_payments = 299, 0, balance * (1 + new_rate) - payment)
    FROM loans JOIN months ON month = due
    WHERE n_payments < 300
)
SELECT record_id, n_payments, last_payment, interest_paid, balance
FROM loans
WHERE n_payments = 300 OR (n_payments > 0 AND due = DATE '2023-03-01')
