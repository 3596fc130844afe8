-- uses: user_activity, user_payment_promo
-- U comes from the first sample's rank sum, and the normal tail from Craig's integral.
WITH samples(test, value, is_first) AS (
    SELECT 'amount', net_amount, payment_method = 'balance' FROM enriched_payments
    WHERE is_valid_purchase AND net_amount IS NOT NULL AND payment_method IN ('balance', 'credit_card')
    UNION ALL
    SELECT 'frequency', n_transactions, loyalty_member FROM user_activity JOIN user_payment_promo USING (user_id)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY test, value) AS tied, rank() OVER (PARTITION BY test ORDER BY value) AS lowest
    FROM samples
),
statistics AS (
    SELECT
        test,
        count(*) FILTER (is_first) AS n1,
        count(*) FILTER (NOT is_first) AS n2,
        n1 + n2 AS n,
        CASE WHEN n1 * n2 > 0
            THEN sum(lowest + (tied - 1) / 2) FILTER (is_first) - n1 * (n1 + 1) / 2 END AS u_statistic,
        n1 * n2 / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0)) AS variance,
        (abs(u_statistic - n1 * n2 / 2) - 0.5) / sqrt(nullif(variance, 0)) AS z
    FROM (VALUES ('amount'), ('frequency')) AS tests(test) LEFT JOIN ranked USING (test)
    GROUP BY test
)
SELECT
    test, n1, n2, u_statistic,
    CASE WHEN u_statistic IS NULL THEN NULL WHEN variance = 0 OR z <= 0 THEN 1
        ELSE list_avg([exp(-z * z / 2 / sin((i + 0.5) * pi() / 200000) ** 2) FOR i IN range(100000)]) END AS p_value
FROM statistics
