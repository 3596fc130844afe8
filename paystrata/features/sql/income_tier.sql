-- uses: user_value, user_payment_promo
WITH ranks AS (
    SELECT user_id, (rank() OVER (ORDER BY amount) + (count(*) OVER (PARTITION BY amount) - 1) / 2) / count(*) OVER ()
        AS spend_percentile
    FROM (SELECT user_id, round(avg_net_amount, 9) AS amount FROM user_value WHERE avg_net_amount IS NOT NULL)
)
SELECT
    user_id, avg_net_amount, credit_card_share, spend_percentile,
    CASE WHEN credit_card_share > 0.5 AND spend_percentile >= 0.66 THEN 'high'
        WHEN credit_card_share = 0 AND spend_percentile <= 0.33 THEN 'low' ELSE 'medium' END AS income_proxy_tier
FROM user_value JOIN user_payment_promo USING (user_id) LEFT JOIN ranks USING (user_id)
