-- uses: segment_top_categories, segment_over_index
WITH usual AS (
    PIVOT (FROM segment_top_categories WHERE value_rank = 1)
    ON feature IN ('primary_city', 'income_proxy_tier', 'payment_profile') USING first(feature_value)
    GROUP BY segment_id
),
standouts AS (PIVOT segment_over_index ON factor_rank IN (1, 2) USING first(proxy_value) GROUP BY segment_id)
SELECT
    segment_id, segment_label, count(*) AS n_users,
    primary_city AS top_city, income_proxy_tier AS top_income_tier, payment_profile AS top_payment_profile,
    "1" AS standout_1, "2" AS standout_2,
    avg(n_valid_purchases) AS mean_purchases, avg(avg_net_amount) AS mean_amount
FROM labelled_users JOIN impute_features USING (user_id) LEFT JOIN usual USING (segment_id)
LEFT JOIN standouts USING (segment_id)
GROUP BY ALL
