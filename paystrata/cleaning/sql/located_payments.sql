-- uses: nearest_polygon_join
WITH matches AS (
    SELECT lat, lon, feature_idx, 'within' AS method FROM point_in_polygon_join WHERE feature_idx IS NOT NULL
    UNION ALL
    SELECT lat, lon, feature_idx, geo_match_method FROM nearest_polygon_join
)
SELECT
    payment.*, province, place.city, city_type,
    coalesce(method, 'unmatched') AS geo_match_method,
    (SELECT arg_min(region_group, list_pos) FROM region_groups WHERE region_groups.city = place.city) AS region_group,
    feature_idx IS NULL AS dq_geo_unmatched
FROM inspected_payments AS payment
LEFT JOIN matches USING (lat, lon)
LEFT JOIN read_boundaries AS place USING (feature_idx)
