-- uses: standardize_transactions
SELECT
    transaction_id,
    sum(n_copies)::BIGINT AS n_rows,
    count(*) AS n_versions,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM (SELECT *, count(*) AS n_copies FROM standardize_transactions WHERE transaction_id IS NOT NULL GROUP BY ALL)
GROUP BY transaction_id
HAVING n_rows > 1
