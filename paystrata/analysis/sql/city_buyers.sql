-- uses: located_payments
SELECT city, user_id, count(*) AS n_purchases
FROM located_payments
WHERE is_completed AND is_refunded IS NOT TRUE AND city IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
