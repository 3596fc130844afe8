-- uses: standardize_transactions, merge_later_pulls
WITH winners AS (SELECT * EXCLUDE (row_source) FROM merge_later_pulls WHERE pull_row_id IS NOT NULL)
SELECT 'removed' AS change, * EXCLUDE (is_completed, is_pending, is_failed), NULL::BIGINT AS pull_row_id
FROM standardize_transactions SEMI JOIN winners USING (transaction_id)
UNION ALL SELECT 'added', * FROM winners
