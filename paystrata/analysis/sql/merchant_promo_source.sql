-- uses: enriched_payments
WITH purchases AS (SELECT * FROM enriched_payments WHERE is_valid_purchase),
merchants AS (
    SELECT
        merchant_id,
        count(DISTINCT user_id) AS n_users,
        count(*) AS n,
        count(*) FILTER (discount_applied) AS k,
        (SELECT count(*) FILTER (discount_applied) / count(*) FROM purchases) AS p
    FROM purchases
    WHERE merchant_id IS NOT NULL
    GROUP BY merchant_id
    HAVING n_users >= 20
),
masses AS (
    SELECT *, CASE WHEN p > 0 AND p < 1 THEN
        [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) + i * ln(p) + (n - i) * ln(1 - p) FOR i IN range(n + 1)]
        END AS logs
    FROM merchants
),
tested AS (
    SELECT *, least(list_sum([exp(l) FOR l IN logs IF l <= logs[k + 1] + ln(1.0000001)]), 1) AS p_value FROM masses
)
SELECT
    merchant_id, n_users, n AS n_transactions, k AS n_discounted, k / n AS discount_rate,
    p AS platform_discount_rate, p_value,
    if(p_value < 0.05 AND k / n > p, 'merchant_funded', 'platform_baseline') AS promo_source
FROM tested
