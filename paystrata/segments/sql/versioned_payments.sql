-- uses: enriched_payments
-- The payments once per version: up to each month, and under each way to treat a blank status.
SELECT months.year_month AS version, payment.*
FROM enriched_payments AS payment
JOIN (SELECT DISTINCT year_month FROM enriched_payments) AS months ON payment.year_month <= months.year_month
UNION ALL BY NAME SELECT 'keep_pending' AS version, * FROM enriched_payments
UNION ALL BY NAME SELECT 'drop' AS version, * FROM enriched_payments WHERE NOT is_blank
UNION ALL BY NAME SELECT 'as_failed' AS version, * REPLACE (is_failed OR is_blank AS is_failed) FROM enriched_payments
