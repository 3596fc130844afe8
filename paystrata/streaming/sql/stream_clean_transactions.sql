-- uses: clean_transactions
SELECT * EXCLUDE (dq_duplicate_transaction_id, dq_any_issue) FROM clean_transactions
