-- uses: enriched_payments
WITH payments AS (
    SELECT *, list_bool_or([*COLUMNS(lambda c: c LIKE 'dq_%' AND NOT regexp_matches(c, 'geo|duplicate'))]) AS flagged
    FROM enriched_payments
)
SELECT
    coalesce(transaction_date::VARCHAR, 'unknown') AS payment_day,
    count(*) AS n_transactions,
    count(*) FILTER (is_pending) AS n_pending,
    count(*) FILTER (is_failed) AS n_failed,
    count(*) FILTER (is_valid_purchase) AS n_valid,
    count(*) FILTER (flagged) AS n_flagged,
    coalesce(sum(net_amount) FILTER (is_valid_purchase), 0) AS gmv,
    n_pending / n_transactions AS pending_share
FROM payments
GROUP BY transaction_date
