-- The rows of the export and of the later pulls, typed, with the trimmed text beside them in "written".
WITH records AS (
    SELECT *, coalesce(transaction_status, '') = '' AS is_blank, transaction_status AS raw_status FROM raw_transactions
    UNION ALL BY NAME
    SELECT * FROM later_pulls
),
trimmed AS (
    SELECT
        pull_row_id, pulled_at, is_blank, raw_status, transaction_date,
        regexp_replace(
            COLUMNS(* EXCLUDE (pull_row_id, pulled_at, is_blank, raw_status, transaction_date)),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')
    FROM records
),
present AS (
    SELECT
        pull_row_id, pulled_at, is_blank, raw_status, transaction_date,
        nullif(regexp_replace(
            COLUMNS(* EXCLUDE (pull_row_id, pulled_at, is_blank, raw_status, transaction_date)),
            '(?i)^(na|n/a|null|none|nan|-|\?)$', ''), '')
    FROM trimmed
),
numeric AS (
    SELECT
        * EXCLUDE (transaction_amount, promo_amount, merchant_rating),
        present AS written,
        try_cast(regexp_extract(
            COLUMNS(['transaction_amount', 'promo_amount', 'merchant_rating']),
            '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM present
)
SELECT
    transaction_id,
    user_id,
    CASE WHEN isfinite(transaction_amount) THEN transaction_amount END AS transaction_amount,
    CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        AND transaction_date NOT LIKE '%0000'
        THEN try_strptime(transaction_date, '%d/%m/%Y')::DATE END AS transaction_date,
    merchant_id,
    merchant_name,
    merchant_category_id,
    geo_location,
    if(lower(payment_method) IN ('balance', 'credit_card'), lower(payment_method), payment_method) AS payment_method,
    user_agent,
    CASE lower(loyalty_program) WHEN 'yes' THEN true WHEN 'no' THEN false END AS loyalty_program,
    CASE lower(discount_applied) WHEN 'yes' THEN true WHEN 'no' THEN false END AS discount_applied,
    CASE WHEN isfinite(promo_amount) THEN promo_amount END AS promo_amount,
    CASE lower(transaction_notes) WHEN 'yes' THEN true WHEN 'no' THEN false END AS transaction_notes,
    CASE WHEN isfinite(merchant_rating) THEN merchant_rating END AS merchant_rating,
    if(lower(transaction_status) IN ('completed', 'failed'), lower(transaction_status), transaction_status)
        AS transaction_status,
    CASE lower(is_refunded) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_refunded,
    coalesce(lower(transaction_status), 'pending') AS transaction_status_clean,
    transaction_status_clean = 'completed' AS is_completed,
    transaction_status_clean = 'pending' AS is_pending,
    transaction_status_clean = 'failed' AS is_failed,
    pull_row_id, pulled_at, is_blank, raw_status, written
FROM numeric
