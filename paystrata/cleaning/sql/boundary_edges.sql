-- One row per listed position of every ring, with the position that follows it. Ring 1 is the outline.
WITH shapes AS (
    SELECT feature_idx, CASE geometry ->> 'type'
        WHEN 'Polygon' THEN [try_cast(geometry -> 'coordinates' AS DOUBLE[][][])]
        WHEN 'MultiPolygon' THEN try_cast(geometry -> 'coordinates' AS DOUBLE[][][][]) END AS polygons
    FROM (SELECT feature_idx, try_cast(geometry_json AS JSON) AS geometry FROM admin_boundaries)
),
polygons AS (SELECT feature_idx, generate_subscripts(polygons, 1) AS polygon_no, unnest(polygons) AS rings FROM shapes),
rings AS (
    SELECT feature_idx, polygon_no, generate_subscripts(rings, 1) AS ring_no, unnest(rings) AS ring FROM polygons
),
ends AS (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b FROM rings)
SELECT feature_idx, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2 FROM ends
