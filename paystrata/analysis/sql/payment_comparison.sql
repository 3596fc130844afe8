-- uses: enriched_payments
WITH methods AS (
    SELECT
        payment_method,
        count(transaction_id) FILTER (is_valid_purchase) AS n_transactions,
        avg(net_amount) FILTER (is_valid_purchase) AS aov,
        avg((discount_applied IS TRUE)::INT) FILTER (is_valid_purchase) AS discount_rate,
        avg((is_refunded IS TRUE)::INT) FILTER (is_completed) AS refund_rate,
        avg(is_failed::INT) AS failure_rate,
        aov * n_transactions
            * CASE payment_method WHEN 'balance' THEN 0.007 WHEN 'credit_card' THEN 0.022 ELSE 0 END AS mdr_cost
    FROM enriched_payments
    WHERE payment_method IS NOT NULL
    GROUP BY payment_method
    HAVING bool_or(is_valid_purchase)
)
SELECT *, coalesce(sum(mdr_cost) OVER (), 0) AS total_mdr_cost FROM methods
