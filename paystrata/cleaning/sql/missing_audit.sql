WITH cells AS (
    SELECT *, regexp_replace(written, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS trimmed
    FROM raw_transactions UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(*) FILTER (written IS NULL) AS n_nan,
    count(*) FILTER (lower(trimmed) IN ('', 'na', 'n/a', 'null', 'none', 'nan', '-', '?')) AS n_hidden_missing_token,
    count(*) FILTER (written != trimmed AND trimmed != '') AS n_whitespace_padded,
    n_nan + n_hidden_missing_token AS n_missing_total,
    100 * n_missing_total / count(*) AS pct_missing_total
FROM cells
GROUP BY column_name
