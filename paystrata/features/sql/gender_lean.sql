-- uses: user_payments
WITH shares AS (
    SELECT
        user_id,
        count(*) FILTER (is_valid_purchase AND merchant_category_id IN ('7230', '5651')) AS n_a,
        count(*) FILTER (is_valid_purchase AND merchant_category_id IN ('5541', '5941', '5251', '7994')) AS n_b,
        n_a / greatest(count(*) FILTER (is_valid_purchase), 1) AS a,
        n_b / greatest(count(*) FILTER (is_valid_purchase), 1) AS b
    FROM user_payments
    GROUP BY user_id
),
scores AS (
    SELECT
        user_id,
        coalesce((a - avg(a) OVER ()) / nullif(stddev_samp(a) OVER (), 0), 0)
            - coalesce((b - avg(b) OVER ()) / nullif(stddev_samp(b) OVER (), 0), 0) AS lean_score,
        n_a + n_b AS n_supporting
    FROM shares
)
SELECT
    *,
    CASE sign(round(lean_score, 12)) WHEN 1 THEN 'female_lean' WHEN -1 THEN 'male_lean' ELSE 'neutral' END
        AS gender_lean_signal,
    CASE WHEN n_supporting >= 1 AND abs(lean_score) < 0.5 THEN 'low'
        WHEN n_supporting >= 2 AND abs(lean_score) < 1.5 THEN 'medium'
        WHEN n_supporting >= 2 THEN 'high' ELSE 'none' END AS gender_lean_confidence
FROM scores
