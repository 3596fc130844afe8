-- uses: typed_records
-- The rows of the export with their flags, coordinates and devices.
WITH pieces AS (
    SELECT
        * EXCLUDE (pull_row_id, pulled_at),
        [try_cast(regexp_extract(piece,
            '^[\t-\r\x{85}\p{Z}]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\t-\r\x{85}\p{Z}]*$', 1) AS DOUBLE)
            FOR piece IN string_split(geo_location, ',')] AS degrees,
        regexp_full_match(user_agent, 'Android[\t-\r\x{85}\p{Z}]+[0-9.]+') AS is_android
    FROM typed_records
    WHERE pull_row_id IS NULL
)
SELECT
    * EXCLUDE (written, degrees, is_android),
    transaction_date IS NULL AS dq_bad_date,
    coalesce(payment_method NOT IN ('balance', 'credit_card'), false) AS dq_invalid_payment_method,
    coalesce(transaction_status NOT IN ('completed', 'failed'), false) AS dq_invalid_transaction_status,
    written.loyalty_program IS NOT NULL AND loyalty_program IS NULL AS dq_invalid_loyalty_program,
    written.discount_applied IS NOT NULL AND discount_applied IS NULL AS dq_invalid_discount_applied,
    written.transaction_notes IS NOT NULL AND transaction_notes IS NULL AS dq_invalid_transaction_notes,
    written.is_refunded IS NOT NULL AND is_refunded IS NULL AS dq_invalid_is_refunded,
    count(*) OVER (PARTITION BY transaction_id) > 1 AS dq_duplicate_transaction_id,
    transaction_amount IS NULL OR transaction_amount <= 0 AS dq_amount_nonpositive,
    (promo_amount < 0) IS TRUE AS dq_promo_negative,
    (promo_amount > transaction_amount) IS TRUE AS dq_promo_exceeds_amount,
    (merchant_rating NOT BETWEEN 1 AND 5) IS TRUE AS dq_rating_out_of_range,
    merchant_rating IS NOT NULL AND NOT is_completed AS dq_rating_on_non_completed,
    is_refunded AND NOT is_completed AS dq_refund_on_non_completed,
    discount_applied AND (promo_amount IS NULL OR promo_amount = 0) AS dq_discount_zero_promo,
    CASE WHEN is_completed THEN merchant_rating END AS merchant_rating_clean,
    CASE WHEN isfinite(degrees[1]) THEN degrees[1] + 0 END AS lat,
    CASE WHEN isfinite(degrees[2]) THEN degrees[2] + 0 END AS lon,
    lat IS NULL OR lon IS NULL AS dq_geo_unparseable,
    NOT dq_geo_unparseable AND lat NOT BETWEEN -11 AND 6 AND lon NOT BETWEEN 95 AND 141 AS dq_geo_outside_indonesia,
    NOT dq_geo_unparseable AND (lat NOT BETWEEN -11 AND 6 OR lon NOT BETWEEN 95 AND 141) AS outside_either_axis,
    CASE WHEN user_agent IS NULL THEN NULL WHEN user_agent IN ('iPhone', 'iPad') THEN 'iOS'
        WHEN is_android THEN 'Android' ELSE 'Unknown' END AS os_family,
    CASE WHEN user_agent IS NULL THEN NULL WHEN user_agent = 'iPad' THEN 'Tablet'
        WHEN os_family = 'Unknown' THEN 'Unknown' ELSE 'Phone' END AS device_type,
    CASE WHEN is_android THEN try_cast(regexp_extract(user_agent, '^[^0-9.]*([0-9]*)', 1) AS DOUBLE) END AS os_major,
    CASE os_family WHEN 'Android' THEN regexp_extract(user_agent, '[0-9.]+') WHEN 'Unknown' THEN user_agent END
        AS os_version,
    CASE WHEN user_agent IS NOT NULL THEN (os_major < 8) IS TRUE END AS info_legacy_os
FROM pieces
