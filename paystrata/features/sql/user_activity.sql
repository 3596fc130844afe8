-- uses: user_payments
SELECT
    user_id,
    count(*) AS n_transactions,
    count(*) FILTER (is_valid_purchase) AS n_valid_purchases,
    count(DISTINCT transaction_date) AS active_days,
    count(DISTINCT year_month) AS active_months,
    max(transaction_date) - min(transaction_date) AS tenure_days,
    (SELECT max(transaction_date) FROM enriched_payments) - max(transaction_date) AS recency_days
FROM user_payments
GROUP BY user_id
