-- uses: merged_payments, standardize_transactions
WITH payments AS (
    SELECT
        *,
        is_completed AND is_refunded IS NOT TRUE AS is_valid,
        CASE WHEN is_valid THEN transaction_amount - coalesce(promo_amount, 0) END AS net,
        CASE WHEN is_completed THEN merchant_rating END AS rating
    FROM merged_payments
),
pulled AS (SELECT transaction_id, user_id FROM merged_payments WHERE row_source != 'kept'),
touched AS (
    SELECT user_id FROM pulled
    UNION SELECT user_id FROM standardize_transactions SEMI JOIN pulled USING (transaction_id)
)
SELECT
    user_id,
    CASE WHEN user_id NOT IN (SELECT user_id FROM standardize_transactions WHERE user_id IS NOT NULL) THEN 'new'
        WHEN user_id IN (SELECT user_id FROM touched) THEN 'touched' ELSE 'untouched' END AS refresh_status,
    count(*) AS n_transactions,
    count(*) FILTER (is_valid) AS n_valid_purchases,
    count(DISTINCT transaction_date) AS active_days,
    count(DISTINCT strftime(transaction_date, '%Y-%m')) AS active_months,
    max(transaction_date) - min(transaction_date) AS tenure_days,
    (SELECT max(transaction_date) FROM payments) - max(transaction_date) AS recency_days,
    coalesce(sum(net), 0) AS total_net_amount,
    if(n_valid_purchases = 0, 0, avg(net)) AS avg_net_amount,
    if(n_valid_purchases = 0, 0, median(net)) AS median_net_amount,
    if(n_valid_purchases = 0, 0, max(net)) AS max_net_amount,
    if(avg_net_amount = 0, 0, stddev_samp(net) / avg(net)) AS cv_net_amount,
    avg(is_failed::INT) AS failure_rate,
    coalesce(avg((is_refunded IS TRUE)::INT) FILTER (is_completed), 0) AS refund_rate,
    avg(rating) AS avg_rating,
    coalesce(stddev_samp(rating), 0) AS rating_std,
    avg((transaction_notes IS TRUE)::INT) AS notes_share
FROM payments
WHERE user_id IS NOT NULL
GROUP BY user_id
