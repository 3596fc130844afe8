-- uses: typed_records
SELECT * EXCLUDE (pull_row_id, pulled_at, is_blank, raw_status, written) FROM typed_records WHERE pull_row_id IS NULL
