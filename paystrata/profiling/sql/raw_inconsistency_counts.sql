SELECT
    count(*) FILTER (transaction_status = 'failed') AS n_failed,
    count(*) FILTER (transaction_status = 'failed' AND merchant_rating != '') AS n_failed_with_rating,
    n_failed_with_rating / nullif(n_failed, 0) AS failed_rating_share,
    count(*) FILTER (transaction_status = 'failed' AND is_refunded = 'yes') AS n_refund_on_failed,
    count(*) FILTER (discount_applied = 'yes' AND coalesce(promo_amount, '') IN ('', '0', '0.0'))
        AS n_discount_zero_promo
FROM raw_transactions
