-- uses: enriched_payments
WITH marks AS (
    SELECT
        user_id,
        is_valid_purchase,
        merchant_category_id = '8211' AS parental,
        merchant_category_id = '8220' AS student,
        merchant_category_id = '5541' AS vehicle,
        merchant_category_id IN ('5251', '5712') AS homeowner,
        merchant_category_id = '5912' AS health_care,
        merchant_category_id = '5941' AS active_lifestyle
    FROM enriched_payments
),
counts AS (
    SELECT user_id, signal, count(*) FILTER (is_valid_purchase) AS n_valid,
        count(*) FILTER (is_valid_purchase AND hit) AS n
    FROM marks UNPIVOT INCLUDE NULLS (hit FOR signal IN (COLUMNS(* EXCLUDE (user_id, is_valid_purchase))))
    GROUP BY ALL
),
graded AS (
    SELECT user_id, signal, n, CASE
        WHEN n = 0 THEN 'none'
        WHEN 2 * n * sum(n_valid) OVER w <= 3 * n_valid * sum(n) OVER w THEN 'low'
        WHEN n * sum(n_valid) OVER w <= 3 * n_valid * sum(n) OVER w THEN 'medium'
        ELSE 'high' END AS confidence
    FROM counts
    WINDOW w AS (PARTITION BY signal)
    QUALIFY user_id IS NOT NULL
)
PIVOT graded
ON signal IN ('parental', 'student', 'vehicle', 'homeowner', 'health_care', 'active_lifestyle')
USING first(n) AS signal_count, first(confidence) AS signal_confidence
GROUP BY user_id
