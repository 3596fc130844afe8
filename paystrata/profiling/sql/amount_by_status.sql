-- uses: inspected_payments
SELECT
    status_group,
    count(is_blank) AS n_rows,
    count(transaction_amount) AS n_amounts,
    avg(transaction_amount) AS mean_amount,
    median(transaction_amount) AS median_amount
FROM (VALUES ('completed', 'completed'), ('failed', 'failed'), ('blank', '')) AS groups(status_group, written)
LEFT JOIN inspected_payments ON coalesce(raw_status, '') = written
GROUP BY status_group
