-- uses: clean_transactions, missing_audit
WITH summary AS (
    SELECT
        count(*)::DOUBLE AS n_transactions,
        count(DISTINCT user_id)::DOUBLE AS n_users,
        count(DISTINCT merchant_id)::DOUBLE AS n_merchants,
        count(DISTINCT merchant_category_id)::DOUBLE AS n_mcc_categories,
        100 * avg((geo_match_method != 'unmatched')::INT) AS geo_match_coverage_pct
    FROM clean_transactions
),
flags AS (SELECT coalesce(sum(COLUMNS('^dq_')::INT), 0)::DOUBLE FROM clean_transactions)
SELECT 'summary' AS section, item, value, NULL::DATE AS date_value FROM summary UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'date_range', 'first', NULL, min(transaction_date) FROM clean_transactions
UNION ALL SELECT 'date_range', 'last', NULL, max(transaction_date) FROM clean_transactions
UNION ALL SELECT 'missing', column_name, n_missing_total, NULL FROM missing_audit
UNION ALL SELECT 'status', transaction_status_clean, count(*), NULL FROM clean_transactions GROUP BY ALL
UNION ALL SELECT 'flag', item, value, NULL FROM flags UNPIVOT (value FOR item IN (COLUMNS(*)))
UNION ALL SELECT 'geo_method', geo_match_method, count(*), NULL FROM clean_transactions GROUP BY ALL
UNION ALL SELECT 'city', province || ' / ' || city, count(*), NULL
    FROM clean_transactions WHERE city IS NOT NULL GROUP BY ALL
