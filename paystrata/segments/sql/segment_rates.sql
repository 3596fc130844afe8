-- uses: labelled_users, city_buyers, user_devices
WITH cases(user_id, metric, outcome) AS (
    SELECT user_id, 'repeat_rate', (n_purchases > 1)::DOUBLE FROM city_buyers
    UNION ALL SELECT user_id, 'discount_rate', (discount_applied IS TRUE)::INT
    FROM user_payments WHERE is_valid_purchase
    UNION ALL SELECT user_id, 'card_share', ((payment_method = 'credit_card') IS TRUE)::INT
    FROM user_payments WHERE is_valid_purchase
    UNION ALL SELECT user_id, 'legacy_share', is_legacy_os::INT FROM user_devices
    UNION ALL SELECT user_id, 'never_promo_share', bool_and(discount_applied IS NOT TRUE)::INT
        FROM user_payments WHERE is_valid_purchase GROUP BY user_id
    UNION ALL SELECT user_id, 'mean_rating', merchant_rating_clean
    FROM user_payments WHERE merchant_rating_clean IS NOT NULL
)
SELECT metric, segment_label, count(*) AS n, avg(outcome) AS value
FROM cases JOIN labelled_users USING (user_id) GROUP BY ALL
