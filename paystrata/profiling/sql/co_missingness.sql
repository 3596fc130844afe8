SELECT
    column_name,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (is_blank AND status_is_blank) AS n_blank_with_status,
    bool_and(is_blank = status_is_blank) AS same_rows_as_status
FROM (
    SELECT coalesce(COLUMNS(*), '') = '', coalesce(transaction_status, '') = '' AS status_is_blank FROM raw_transactions
) UNPIVOT (is_blank FOR column_name IN (COLUMNS(* EXCLUDE (status_is_blank))))
GROUP BY column_name
