-- uses: user_payments
SELECT
    user_id,
    count(DISTINCT merchant_category_id) FILTER (is_valid_purchase) AS n_categories,
    count(DISTINCT merchant_id) FILTER (is_valid_purchase) AS n_merchants,
    coalesce(ln(2) * entropy(merchant_category_id) FILTER (is_valid_purchase), 0) AS category_entropy,
    coalesce(ln(2) * entropy(merchant_id) FILTER (is_valid_purchase), 0) AS merchant_diversity,
    if(bool_or(is_valid_purchase), 1 - n_merchants / count(*) FILTER (is_valid_purchase), 0) AS merchant_repeat_ratio
FROM user_payments
GROUP BY user_id
