-- uses: user_payments
SELECT
    user_id,
    avg(is_failed::INT) AS failure_rate,
    coalesce(avg((is_refunded IS TRUE)::INT) FILTER (is_completed), 0) AS refund_rate,
    avg(merchant_rating_clean) AS avg_rating,
    coalesce(stddev_samp(merchant_rating_clean), 0) AS rating_std,
    avg((transaction_notes IS TRUE)::INT) AS notes_share
FROM user_payments
GROUP BY user_id
