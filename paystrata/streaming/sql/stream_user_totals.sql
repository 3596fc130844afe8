-- uses: user_payments
SELECT
    user_id,
    count(*) AS n_transactions,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    count(DISTINCT transaction_date) AS active_days,
    avg(is_failed::INT) AS failure_rate,
    bool_or(loyalty_program IS TRUE) AS loyalty_member,
    count(*) FILTER (is_valid_purchase) AS n_valid_purchases,
    count(DISTINCT merchant_id) FILTER (is_valid_purchase) AS n_merchants,
    coalesce(sum(net_amount) FILTER (is_valid_purchase), 0) AS total_net_amount
FROM user_payments
GROUP BY user_id
