-- uses: standardize_transactions
SELECT * FROM standardize_transactions
