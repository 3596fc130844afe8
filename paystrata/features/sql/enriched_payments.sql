-- uses: inspected_payments
SELECT
    payment.*,
    coalesce(description, 'Unknown') AS mcc_description,
    coalesce(mcc_group, 'Other') AS mcc_group,
    (merchant_category_id = '5412') IS TRUE AS info_mcc_non_standard,
    transaction_amount - coalesce(promo_amount, 0) AS net_amount,
    CASE WHEN transaction_amount > 0 THEN promo_amount / transaction_amount END AS discount_rate,
    is_completed AND is_refunded IS NOT TRUE AS is_valid_purchase,
    discount_applied AND NOT dq_discount_zero_promo AS is_discount_clean,
    strftime(transaction_date, '%Y-%m') AS year_month,
    week(transaction_date)::INT AS week,
    dayname(transaction_date) AS day_of_week,
    (isodow(transaction_date) >= 6) IS TRUE AS is_weekend,
    (day(transaction_date) NOT BETWEEN 4 AND 24) IS TRUE AS is_payday_window,
    (transaction_date BETWEEN '2024-04-07' AND '2024-04-13') IS TRUE AS is_lebaran_period
FROM inspected_payments AS payment LEFT JOIN merchant_categories USING (merchant_category_id)
