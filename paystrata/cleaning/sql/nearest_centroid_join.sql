-- uses: inspected_payments
WITH matched AS (
    SELECT transaction_id, lat, lon, (
        SELECT arg_min(c.list_pos, ((c.lat - p.lat) ** 2 + (c.lon - p.lon) ** 2, c.list_pos))
        FROM city_centroids AS c WHERE NOT p.dq_geo_unparseable) AS list_pos
    FROM inspected_payments AS p
)
SELECT
    transaction_id, matched.lat, matched.lon, province, city, city_type,
    if(list_pos IS NULL, 'unmatched', 'centroid_fallback') AS geo_match_method,
    (SELECT arg_min(g.region_group, g.list_pos) FROM region_groups AS g WHERE g.city = centre.city) AS region_group,
    list_pos IS NULL AS dq_geo_unmatched
FROM matched LEFT JOIN city_centroids AS centre USING (list_pos)
