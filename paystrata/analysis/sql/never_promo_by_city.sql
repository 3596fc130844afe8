-- uses: usual_cities, user_payments
WITH buyers AS (
    SELECT
        city, user_id NOT IN (SELECT user_id FROM user_payments WHERE is_valid_purchase AND discount_applied) AS never
    FROM usual_cities
)
SELECT city, count(*) AS n_users, count(*) FILTER (never) AS n_never, n_never / n_users AS never_promo_share
FROM buyers
GROUP BY city
