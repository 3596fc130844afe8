-- uses: typed_records
WITH records AS (SELECT * EXCLUDE (is_blank, raw_status, written) FROM typed_records),
exported AS (SELECT * FROM records WHERE pull_row_id IS NULL),
winners AS (
    SELECT * FROM records WHERE pull_row_id IS NOT NULL AND transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY pulled_at DESC, pull_row_id DESC) = 1
)
SELECT *, 'kept' AS row_source FROM exported ANTI JOIN winners USING (transaction_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN exported USING (transaction_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN exported USING (transaction_id)
