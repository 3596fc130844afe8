-- uses: inspected_payments
WITH levels(dimension, level, is_blank) AS (
    SELECT 'day', transaction_date::VARCHAR, is_blank FROM inspected_payments
    UNION ALL SELECT 'payment_method', payment_method, coalesce(transaction_status, '') = '' FROM raw_transactions
    UNION ALL SELECT 'merchant_category_id', merchant_category_id, coalesce(transaction_status, '') = ''
    FROM raw_transactions
)
SELECT dimension, level, count(*) AS n_rows, count(*) FILTER (is_blank) AS n_blank, n_blank / n_rows AS blank_share
FROM levels
WHERE level IS NOT NULL
GROUP BY dimension, level
