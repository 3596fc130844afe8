-- uses: labelled_users, build_user_features
WITH attributes AS (
    SELECT
        segment_id, segment_label, primary_city, primary_province, primary_region_group, payment_profile, os_family,
        income_proxy_tier, gender_lean_signal, age_bracket_estimate, education_signal, work_location_estimate,
        working_status_estimate, marital_family_proxy
    FROM labelled_users JOIN build_user_features USING (user_id)
)
SELECT
    segment_id, feature,
    (row_number() OVER (PARTITION BY segment_id, feature ORDER BY count(*) DESC, feature_value))::INT AS value_rank,
    segment_label, feature_value,
    count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY segment_id, feature) AS share
FROM attributes UNPIVOT (feature_value FOR feature IN (COLUMNS(* EXCLUDE (segment_id, segment_label))))
GROUP BY segment_id, segment_label, feature, feature_value
QUALIFY value_rank <= 3
