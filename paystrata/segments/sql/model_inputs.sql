-- uses: user_activity, user_value, user_diversity, user_payment_promo, user_quality, user_time_patterns
-- One row per user and clustering input; "value" is null unless finite, and "imputed" never is.
WITH users AS (
    SELECT
        user_id, recency_days, active_months, n_valid_purchases, avg_net_amount, cv_net_amount, category_entropy,
        merchant_diversity, merchant_repeat_ratio, discount_tx_share, credit_card_share, failure_rate, refund_rate,
        weekend_share, lebaran_lift, loyalty_member
    FROM user_activity
    JOIN user_value USING (user_id) JOIN user_diversity USING (user_id) JOIN user_payment_promo USING (user_id)
    JOIN user_quality USING (user_id) JOIN user_time_patterns USING (user_id)
),
cells AS (
    SELECT user_id, feature, CASE WHEN isfinite(x) THEN x END AS value
    FROM (SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM users)
        UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
)
SELECT *, coalesce(value, median(value) OVER (PARTITION BY feature), 0) AS imputed FROM cells
