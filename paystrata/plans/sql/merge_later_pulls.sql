-- uses: merged_payments
SELECT * EXCLUDE (is_completed, is_pending, is_failed, pulled_at, pull_row_id), pull_row_id FROM merged_payments
