-- uses: model_inputs
SELECT
    a.feature AS feature_a,
    b.feature AS feature_b,
    count(a.value + b.value) AS n_users,
    CASE WHEN isfinite(corr(a.value, b.value)) THEN corr(a.value, b.value) END AS correlation
FROM model_inputs AS a JOIN model_inputs AS b USING (user_id)
WHERE a.feature != 'loyalty_member' AND b.feature != 'loyalty_member'
GROUP BY a.feature, b.feature
