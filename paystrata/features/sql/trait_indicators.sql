-- uses: user_diversity, user_burstiness, user_quality, user_category_shares, user_time_patterns, user_geography
-- uses: user_value
-- One row per user and indicator, with its signed standardised value.
WITH signs(trait, indicator, sign) AS (
    VALUES
        ('openness', 'category_entropy', 1), ('openness', 'n_categories', 1), ('openness', 'merchant_diversity', 1),
        ('conscientiousness', 'burstiness', -1), ('conscientiousness', 'failure_rate', -1),
        ('conscientiousness', 'essential_share', 1), ('conscientiousness', 'payday_share', -1),
        ('extraversion', 'social_share', 1), ('extraversion', 'weekend_share', 1), ('extraversion', 'n_cities', 1),
        ('agreeableness', 'avg_rating', 1), ('agreeableness', 'merchant_repeat_ratio', 1),
        ('agreeableness', 'notes_share', -1),
        ('neuroticism', 'refund_rate', 1), ('neuroticism', 'rating_std', 1), ('neuroticism', 'cv_net_amount', 1)
),
users AS (
    SELECT * FROM user_diversity
    JOIN user_burstiness USING (user_id) JOIN user_quality USING (user_id) JOIN user_category_shares USING (user_id)
    JOIN user_time_patterns USING (user_id) JOIN user_value USING (user_id)
    JOIN (SELECT user_id, n_cities FROM user_geography) USING (user_id)
),
filled AS (
    SELECT user_id, trait, indicator, sign, coalesce(value, median(value) OVER (PARTITION BY indicator)) AS x
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM users)
        UNPIVOT INCLUDE NULLS (value FOR indicator IN (COLUMNS(* EXCLUDE (user_id))))
    JOIN signs USING (indicator)
)
SELECT
    user_id, trait, indicator,
    if(min(x) OVER w < max(x) OVER w, sign * (x - avg(x) OVER w) / stddev_samp(x) OVER w, 0) AS z
FROM filled
WINDOW w AS (PARTITION BY indicator)
