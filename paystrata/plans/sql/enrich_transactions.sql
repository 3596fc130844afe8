-- uses: enriched_payments
SELECT
    transaction_id, user_id, transaction_date, mcc_description, mcc_group, info_mcc_non_standard, net_amount,
    discount_rate, is_valid_purchase, is_discount_clean, year_month, week, day_of_week, is_weekend, is_payday_window,
    is_lebaran_period
FROM enriched_payments
