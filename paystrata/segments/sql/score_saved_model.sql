-- uses: model_inputs
WITH scaled AS (
    SELECT
        user_id, feature,
        coalesce(value, fill_value) AS filled,
        if(spread = 0, 0, (if(feature = 'avg_net_amount', ln(1 + greatest(filled, 0)), filled) - shift) / spread) AS x
    FROM model_inputs JOIN model_scaling USING (feature)
),
centres AS (FROM model_centres UNPIVOT (centre FOR feature IN (COLUMNS(* EXCLUDE (segment_id)))))
SELECT user_id, segment_id, sum((x - centre) ** 2 ORDER BY feature) AS sq_distance
FROM scaled JOIN centres USING (feature)
GROUP BY user_id, segment_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY sq_distance, segment_id) = 1
