-- uses: label_segments, category_performance, merchant_promo_source, os_version_coverage, payment_comparison
-- uses: loyalty_comparison, loyalty_frequency_test
SELECT
    count(*) AS n_transactions,
    count(DISTINCT user_id) AS n_users,
    count(DISTINCT merchant_id) AS n_merchants,
    min(transaction_date) AS first_date,
    max(transaction_date) AS last_date,
    (SELECT count(*) FROM label_segments) AS n_segments,
    (SELECT first(segment_label ORDER BY s.n_users DESC, segment_id) FROM label_segments AS s) AS largest_segment_label,
    (SELECT max(s.n_users) / sum(s.n_users) FROM label_segments AS s) AS largest_segment_share,
    (SELECT mcc_group FROM category_performance WHERE is_best_selling) AS best_selling,
    (SELECT mcc_group FROM category_performance WHERE is_rarely_ordered) AS rarely_ordered,
    (SELECT count(*) FROM merchant_promo_source) AS n_eligible_merchants,
    (SELECT count(*) FROM merchant_promo_source WHERE promo_source = 'merchant_funded') AS n_merchant_funded,
    avg((discount_applied IS TRUE)::INT) FILTER (is_valid_purchase) AS platform_discount_rate,
    (SELECT min(v.recommended_min_version) FROM os_version_coverage AS v) AS recommended_min_version,
    (SELECT min(m.total_mdr_cost) FROM payment_comparison AS m) AS total_mdr_cost,
    (SELECT avg_n_transactions FROM loyalty_comparison WHERE loyalty_group = 'members') AS members_avg_transactions,
    (SELECT avg_n_transactions FROM loyalty_comparison WHERE loyalty_group = 'non_members')
        AS non_members_avg_transactions,
    (SELECT significant FROM loyalty_frequency_test) AS loyalty_significant
FROM enriched_payments
