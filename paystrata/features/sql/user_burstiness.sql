-- uses: user_payments
WITH gaps AS (
    SELECT
        user_id, transaction_date - lag(transaction_date) OVER (PARTITION BY user_id ORDER BY transaction_date) AS gap
    FROM user_payments
)
SELECT
    user_id,
    count(gap) AS n_gaps,
    coalesce(avg(gap), 0) AS avg_gap_days,
    if(n_gaps < 2 OR avg_gap_days = 0, 0, (stddev_pop(gap) - avg(gap)) / (stddev_pop(gap) + avg(gap))) AS burstiness
FROM gaps
GROUP BY user_id
