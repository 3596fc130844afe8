-- uses: point_in_polygon_join
-- Half a degree is more than 50 km in Web Mercator at any latitude.
WITH outside AS (SELECT lat, lon FROM point_in_polygon_join WHERE feature_idx IS NULL),
candidates AS MATERIALIZED (
    SELECT lat, lon, feature_idx, 6378137 * radians(lon) AS x, 6378137 * asinh(tan(radians(lat))) AS y
    FROM outside
    JOIN read_boundaries ON lon BETWEEN min_lon - 0.5 AND max_lon + 0.5 AND lat BETWEEN min_lat - 0.5 AND max_lat + 0.5
    WHERE abs(lat) < 90
),
edges AS MATERIALIZED (
    SELECT
        feature_idx, 6378137 * radians(x1) AS ax, 6378137 * asinh(tan(radians(y1))) AS ay,
        6378137 * radians(x2) - ax AS dx, 6378137 * asinh(tan(radians(y2))) - ay AS dy
    FROM boundary_edges
),
feet AS (
    SELECT
        *, if(dx = 0 AND dy = 0, 0, least(greatest(((x - ax) * dx + (y - ay) * dy) / (dx * dx + dy * dy), 0), 1)) AS t
    FROM candidates JOIN edges USING (feature_idx)
),
distances AS (
    SELECT lat, lon, feature_idx, min(sqrt((x - ax - t * dx) ** 2 + (y - ay - t * dy) ** 2)) AS metres
    FROM feet
    GROUP BY ALL
),
winners AS (
    SELECT lat, lon, min(feature_idx) AS feature_idx, if(best < 0.001, 0, best) AS distance_m
    FROM (SELECT *, min(metres) OVER (PARTITION BY lat, lon) AS best FROM distances)
    WHERE best <= 50000 AND metres <= best + 0.001
    GROUP BY lat, lon, best
)
SELECT
    lat, lon, if(feature_idx IS NULL, 'unmatched', 'nearest') AS geo_match_method,
    feature_idx, province, city, distance_m
FROM outside LEFT JOIN winners USING (lat, lon) LEFT JOIN read_boundaries USING (feature_idx)
