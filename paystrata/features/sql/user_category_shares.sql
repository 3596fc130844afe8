-- uses: user_payments
WITH marks AS (
    SELECT
        user_id,
        is_valid_purchase,
        mcc_group = 'Active Lifestyle' AS share_active_lifestyle,
        mcc_group = 'Education' AS share_education,
        mcc_group = 'Entertainment' AS share_entertainment,
        mcc_group = 'Essentials' AS share_essentials,
        mcc_group = 'Food & Dining' AS share_food_dining,
        mcc_group = 'Health' AS share_health,
        mcc_group = 'Home' AS share_home,
        mcc_group = 'Other' AS share_other,
        mcc_group = 'Personal Care' AS share_personal_care,
        mcc_group = 'Retail' AS share_retail,
        mcc_group = 'Travel' AS share_travel,
        mcc_group = 'Vehicle' AS share_vehicle,
        (merchant_category_id IN ('5812', '5814', '7994')) IS TRUE AS social_share,
        (merchant_category_id IN ('5411', '5912')) IS TRUE AS essential_share
    FROM user_payments
)
SELECT user_id, coalesce(avg(COLUMNS('share')::INT) FILTER (is_valid_purchase), 0) FROM marks GROUP BY user_id
