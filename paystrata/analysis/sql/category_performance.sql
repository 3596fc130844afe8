-- uses: enriched_payments
WITH purchases AS (
    SELECT *, max(transaction_date) OVER () - min(transaction_date) OVER () + 1 AS span
    FROM enriched_payments
    WHERE is_valid_purchase
),
groups AS (
    SELECT
        mcc_group, span,
        count(transaction_id) AS n_transactions,
        coalesce(sum(net_amount), 0) AS gmv,
        count(DISTINCT user_id) AS n_users,
        nullif(count(*) FILTER (month(transaction_date) = 3), 0) AS march,
        nullif(count(*) FILTER (month(transaction_date) = 5), 0) AS may,
        nullif(count(*) FILTER (is_lebaran_period), 0) AS n_in,
        nullif(count(*) FILTER (NOT is_lebaran_period), 0) AS n_out
    FROM purchases
    GROUP BY ALL
)
SELECT
    mcc_group, n_transactions, gmv, n_users,
    100 * (may - march) / march AS march_to_may_growth_pct,
    CASE WHEN span > 7 THEN (n_in / 7) / (n_out / (span - 7)) END AS lebaran_lift,
    mcc_group = (SELECT first(mcc_group ORDER BY n_transactions DESC, mcc_group) FROM groups) AS is_best_selling,
    mcc_group = (SELECT first(mcc_group ORDER BY n_transactions, mcc_group) FROM groups) AS is_rarely_ordered
FROM groups
