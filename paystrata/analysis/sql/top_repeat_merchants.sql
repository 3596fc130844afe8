-- uses: user_payments
WITH merchants AS (
    SELECT
        merchant_id, count(*) AS n_users, count(*) FILTER (n > 1) AS n_repeat_users,
        n_repeat_users / n_users AS repeat_rate
    FROM (SELECT merchant_id, user_id, count(*) AS n FROM user_payments WHERE is_valid_purchase GROUP BY ALL)
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
    HAVING n_users >= 20
)
SELECT
    merchant_id,
    (row_number() OVER (ORDER BY repeat_rate DESC, merchant_id))::INT AS merchant_rank,
    * EXCLUDE (merchant_id)
FROM merchants
QUALIFY merchant_rank <= 15
