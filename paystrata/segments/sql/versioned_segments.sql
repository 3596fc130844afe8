-- uses: versioned_payments
-- Every user's clustering inputs and segment under the saved model, in each version of the payments.
WITH ends AS (SELECT version, max(transaction_date) AS last_date FROM versioned_payments GROUP BY version),
payers AS (
    SELECT
        version, user_id,
        max(last_date) - max(transaction_date) AS recency_days,
        count(DISTINCT year_month) AS active_months,
        count(*) FILTER (is_valid_purchase) AS n_valid_purchases,
        count(*) FILTER (payment_method = 'credit_card') / count(*) AS credit_card_share,
        avg(is_failed::INT) AS failure_rate,
        coalesce(avg((is_refunded IS TRUE)::INT) FILTER (is_completed), 0) AS refund_rate,
        bool_or(loyalty_program IS TRUE) AS loyalty_member
    FROM versioned_payments JOIN ends USING (version)
    WHERE user_id IS NOT NULL
    GROUP BY version, user_id
),
buyers AS (
    SELECT
        version, user_id,
        avg(net_amount) AS mean_net,
        if(mean_net = 0, 0, stddev_samp(net_amount) / mean_net) AS variation,
        ln(2) * entropy(merchant_category_id) AS category_entropy,
        ln(2) * entropy(merchant_id) AS merchant_diversity,
        1 - count(DISTINCT merchant_id) / count(*) AS merchant_repeat_ratio,
        avg((discount_applied IS TRUE)::INT) AS discount_tx_share,
        avg(is_weekend::INT) AS weekend_share,
        count(*) FILTER (is_lebaran_period) AS n_in,
        count(*) - n_in AS n_out,
        coalesce(max(transaction_date) - min(transaction_date) + 1, 0) AS span,
        if(n_out = 0, 'inf'::DOUBLE, (n_in / 7) / (n_out / greatest(span - 7, 1))) AS lebaran_lift
    FROM versioned_payments
    WHERE is_valid_purchase
    GROUP BY version, user_id
),
users AS (
    SELECT
        version, user_id, recency_days, active_months, n_valid_purchases,
        if(n_valid_purchases = 0, 0, mean_net) AS avg_net_amount,
        if(n_valid_purchases = 0, 0, variation) AS cv_net_amount,
        coalesce(COLUMNS('category_entropy|merchant_diversity|merchant_repeat_ratio|discount_tx_share'), 0),
        credit_card_share, failure_rate, refund_rate,
        coalesce(COLUMNS('weekend_share|lebaran_lift'), 0),
        loyalty_member
    FROM payers LEFT JOIN buyers USING (version, user_id)
),
scaled AS (
    SELECT
        version, user_id, feature,
        if(isfinite(value), value, fill_value) AS filled,
        if(spread = 0, 0, (if(feature = 'avg_net_amount', ln(1 + greatest(filled, 0)), filled) - shift) / spread) AS x
    FROM (SELECT version, user_id, COLUMNS(* EXCLUDE (version, user_id))::DOUBLE FROM users)
        UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (version, user_id))))
    JOIN model_scaling USING (feature)
),
nearest AS (
    SELECT version, user_id, segment_id
    FROM scaled
    JOIN (FROM model_centres UNPIVOT (centre FOR feature IN (COLUMNS(* EXCLUDE (segment_id))))) USING (feature)
    GROUP BY version, user_id, segment_id
    QUALIFY row_number() OVER (PARTITION BY version, user_id ORDER BY sum((x - centre) ** 2), segment_id) = 1
)
SELECT * FROM users JOIN nearest USING (version, user_id)
