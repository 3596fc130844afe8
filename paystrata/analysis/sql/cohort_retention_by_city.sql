-- uses: usual_cities, user_payments
WITH months AS (SELECT user_id, month(transaction_date) AS month FROM user_payments WHERE is_valid_purchase),
cohort AS (
    SELECT city, user_id IN (SELECT user_id FROM months WHERE month IN (4, 5)) AS retained
    FROM usual_cities
    WHERE user_id IN (SELECT user_id FROM months WHERE month = 3)
)
SELECT city, count(*) AS n_cohort, count(*) FILTER (retained) AS n_retained, n_retained / n_cohort AS retention_rate
FROM cohort
GROUP BY city
