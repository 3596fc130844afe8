-- uses: impute_features
SELECT
    user_id,
    coalesce(
        (COLUMNS(* EXCLUDE (user_id)) - avg(COLUMNS(* EXCLUDE (user_id))) OVER ())
            / nullif(stddev_pop(COLUMNS(* EXCLUDE (user_id))) OVER (), 0),
        0)
FROM (SELECT * REPLACE (ln(1 + greatest(avg_net_amount, 0)) AS avg_net_amount) FROM impute_features)
