SELECT record_id, day AS rate_day, annual_rate, 0.75 * resale_price * r / (1 - pow(1 + r, -300)) AS instalment
FROM priced_sales ASOF LEFT JOIN daily_loan_rates ON month > day
