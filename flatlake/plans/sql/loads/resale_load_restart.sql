WITH first_run AS (
    FROM curated_sales WHERE published_at <= TIMESTAMP '2022-11-02 12:00:00' AND month_text IS DISTINCT FROM '2022-11'
), later_runs AS (
    -- The restart replaces every month of the stopped run, except the one that is open by then.
    FROM curated_sales
    WHERE coalesce(month > (SELECT max(month) FROM first_run), (SELECT max(month) IS NULL FROM first_run))
      AND published_at <= CASE month_text WHEN '2023-03' THEN TIMESTAMP '2023-02-02 12:00:00'
                                          ELSE TIMESTAMP '2023-03-02 12:00:00' END
)
SELECT month, town, flat_type, block, street_name, storey_range, floor_area_sqm, flat_model,
       lease_commence_date, remaining_lease, resale_price, maturity, region
FROM (FROM first_run UNION FROM later_runs)
