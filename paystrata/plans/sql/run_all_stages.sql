-- uses: standardize_transactions
WITH sizes AS (SELECT count(*) AS n_payments, count(DISTINCT user_id) AS n_users FROM standardize_transactions)
SELECT 'transactions_clean' AS output_name, 'clean' AS stage, n_payments AS n_rows, n_users, 53 AS n_columns FROM sizes
UNION ALL SELECT 'transactions_enriched', 'features', n_payments, n_users, 66 FROM sizes
UNION ALL SELECT 'user_features', 'features', n_users, n_users, 98 FROM sizes
UNION ALL SELECT 'user_segments', 'segment', n_users, n_users, 3 FROM sizes
UNION ALL SELECT 'analysis_results', 'report', n_payments, n_users, NULL FROM sizes
