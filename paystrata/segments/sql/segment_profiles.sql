-- uses: labelled_users, build_user_features
WITH described AS (
    SELECT user_id, COLUMNS('total_net_amount|is_legacy_os|is_promo_user|avg_rating|_score$')::DOUBLE
    FROM build_user_features
),
cells AS (
    SELECT user_id, feature, 'input' AS feature_role, imputed AS value FROM model_inputs
    UNION ALL
    SELECT user_id, feature, 'profile', value
    FROM described UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (user_id))))
)
SELECT
    segment_id, feature, segment_label,
    count(*) AS n_users,
    count(*) / (SELECT count(*) FROM labelled_users) AS share_of_users,
    feature_role,
    avg(value) AS mean_value
FROM labelled_users JOIN cells USING (user_id)
GROUP BY segment_id, feature, segment_label, feature_role
