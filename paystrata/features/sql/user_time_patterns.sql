-- uses: user_payments
WITH buyers AS (
    SELECT
        user_id,
        count(*) FILTER (is_weekend) / count(*) AS weekend_share,
        count(*) FILTER (is_payday_window) / count(*) AS payday_share,
        count(*) FILTER (is_lebaran_period) AS n_in,
        count(*) - n_in AS n_out,
        n_in / count(*) AS lebaran_share,
        coalesce(max(transaction_date) - min(transaction_date) + 1, 0) AS span,
        if(n_out = 0, 'inf'::DOUBLE, (n_in / 7) / (n_out / greatest(span - 7, 1))) AS lebaran_lift
    FROM user_payments
    WHERE is_valid_purchase
    GROUP BY user_id
)
SELECT user_id, coalesce(COLUMNS('_share|_lift'), 0)
FROM (SELECT DISTINCT user_id FROM user_payments) LEFT JOIN buyers USING (user_id)
