-- uses: score_saved_model, impute_features
WITH means AS (
    SELECT segment_id, count(*) AS n_users, avg(COLUMNS('purchases|avg_net_amount|active_months|recency|discount'))
    FROM score_saved_model JOIN impute_features USING (user_id)
    GROUP BY segment_id
),
z AS (
    SELECT segment_id, coalesce(
        (COLUMNS(* EXCLUDE (segment_id)) - avg(COLUMNS(* EXCLUDE (segment_id))) OVER ())
            / nullif(stddev_samp(COLUMNS(* EXCLUDE (segment_id))) OVER (), 0), 0)
    FROM means
),
scored AS (
    SELECT means.*, z.n_valid_purchases + z.avg_net_amount + z.active_months - z.recency_days AS value_score
    FROM means JOIN z USING (segment_id)
),
after_1 AS (FROM scored ORDER BY value_score DESC, segment_id OFFSET 1),
after_2 AS (FROM after_1 ORDER BY value_score, segment_id OFFSET 1),
after_3 AS (FROM after_2 ORDER BY discount_tx_share DESC, segment_id OFFSET 1),
after_4 AS (FROM after_3 ORDER BY active_months, segment_id OFFSET 1)
SELECT segment_id, n_users, value_score, CASE
    WHEN segment_id IN (SELECT segment_id FROM after_4) THEN 'Regular / Steady Spenders'
    WHEN segment_id IN (SELECT segment_id FROM after_3) THEN 'New / Low Engagement'
    WHEN segment_id IN (SELECT segment_id FROM after_2) THEN 'Bargain Hunters'
    WHEN segment_id IN (SELECT segment_id FROM after_1) THEN 'At-Risk / Dormant'
    ELSE 'Champions (High-Value Loyal)' END AS segment_label
FROM scored
