-- uses: enriched_payments
WITH days AS (
    SELECT transaction_date, count(*) AS n_transactions, is_lebaran_period
    FROM enriched_payments
    WHERE transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    avg(n_transactions) FILTER (is_lebaran_period) OVER () AS holiday_daily_mean,
    avg(n_transactions) FILTER (NOT is_lebaran_period) OVER () AS other_daily_mean,
    holiday_daily_mean / other_daily_mean AS holiday_lift
FROM days
