-- uses: missing_audit, raw_inconsistency_counts, daily_volume, enrich_geo
WITH figures (claim, expected, observed) AS (VALUES
    ('n_transactions', 278932::DOUBLE, (SELECT count(*)::DOUBLE FROM raw_transactions)),
    ('n_users', 24321, (SELECT count(DISTINCT user_id) FROM raw_transactions)),
    ('n_merchants', 6489, (SELECT count(DISTINCT merchant_id) FROM raw_transactions)),
    ('n_mcc_categories', 21, (SELECT count(DISTINCT merchant_category_id) FROM raw_transactions)),
    ('first_date', 20240301, (SELECT strftime(min(transaction_date), '%Y%m%d')::INT FROM daily_volume)),
    ('last_date', 20240531, (SELECT strftime(max(transaction_date), '%Y%m%d')::INT FROM daily_volume)),
    ('n_missing', 0, (SELECT coalesce(sum(n_missing_total), 0) FROM missing_audit)),
    ('n_failed_with_rating', 14025, (SELECT n_failed_with_rating FROM raw_inconsistency_counts)),
    ('n_refund_on_failed', 708, (SELECT n_refund_on_failed FROM raw_inconsistency_counts)),
    ('n_discount_zero_promo', 218, (SELECT n_discount_zero_promo FROM raw_inconsistency_counts)),
    ('holiday_lift', 2.5, (SELECT max(holiday_lift) FROM daily_volume)),
    ('n_cities', 9, (SELECT count(DISTINCT city) FROM enrich_geo)),
    ('n_provinces', 6, (SELECT count(DISTINCT province) FROM enrich_geo))
)
SELECT *, (abs(observed - expected) <= if(claim = 'holiday_lift', 0.05, 0)) IS TRUE AS confirmed FROM figures
