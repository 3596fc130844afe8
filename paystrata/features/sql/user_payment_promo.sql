-- uses: user_payments
SELECT
    user_id,
    count(*) FILTER (payment_method = 'credit_card') / count(*) AS credit_card_share,
    CASE credit_card_share WHEN 0 THEN 'balance_only' WHEN 1 THEN 'credit_card_only' ELSE 'mixed' END
        AS payment_profile,
    coalesce(avg((discount_applied IS TRUE)::INT) FILTER (is_valid_purchase), 0) AS discount_tx_share,
    coalesce(sum(promo_amount) FILTER (is_valid_purchase), 0) AS total_promo_amount,
    if(discount_tx_share = 0, 0, avg(discount_rate) FILTER (is_valid_purchase AND discount_applied))
        AS avg_discount_rate_when_used,
    total_promo_amount > 0 AS is_promo_user,
    bool_or(loyalty_program IS TRUE) AS loyalty_member
FROM user_payments
GROUP BY user_id
