WITH batches AS (
    SELECT DISTINCT dataset, if(length(lo) = 7, 'month', 'day') AS grain, lo, hi, lo_date, hi_date
    FROM manifest_entries
    WHERE length(lo) = length(hi) AND lo_date <= hi_date
), periods AS (
    SELECT dataset, grain, left(period::VARCHAR, length(lo)) AS name,
           date_diff(grain, DATE '2000-01-01', period) AS number,
           count(*) AS n_covering, count(*) FILTER (period = lo_date) AS n_starting
    FROM (SELECT *, unnest(generate_series(lo_date, hi_date, ('1 ' || grain)::INTERVAL))::DATE AS period FROM batches)
    GROUP BY ALL
), runs AS (
    SELECT *, number - row_number() OVER along AS run, number - lag(number) OVER along - 1 AS gap
    FROM periods
    WINDOW along AS (PARTITION BY dataset, grain ORDER BY number)
)
SELECT dataset, grain, min(name) AS first_period, max(name) AS last_period, sum(n_starting)::BIGINT AS n_batches,
       count(*) FILTER (n_covering > 1) AS n_reloaded, nullif(max(gap), 0)::INTEGER AS gap_before
FROM runs
GROUP BY dataset, grain, run
