-- uses: build_user_features
SELECT
    count(*) AS n_users,
    median(active_months) AS median_active_months,
    median(tenure_days) AS median_tenure_days,
    median(burstiness) AS median_burstiness,
    median(avg_net_amount) AS median_avg_net_amount,
    median(cv_net_amount) AS median_cv_net_amount,
    median(category_entropy) AS median_category_entropy,
    median(merchant_repeat_ratio) AS median_merchant_repeat_ratio,
    median(primary_city_share) AS median_primary_city_share,
    median(failure_rate) AS median_failure_rate,
    median(refund_rate) AS median_refund_rate,
    median(weekend_share) AS median_weekend_share,
    median(payday_share) AS median_payday_share,
    avg(is_multi_city::INT) AS multi_city_share,
    avg((payment_profile = 'credit_card_only')::INT) AS credit_card_only_share,
    avg((payment_profile = 'balance_only')::INT) AS balance_only_share,
    avg(is_promo_user::INT) AS promo_user_share,
    avg((os_family IS NOT DISTINCT FROM 'Android')::INT) AS android_share,
    avg(is_legacy_os::INT) AS legacy_os_share
FROM build_user_features
