-- uses: inspected_payments, read_boundaries
WITH points AS (
    SELECT lat, lon, count(*) AS n_transactions FROM inspected_payments WHERE NOT dq_geo_unparseable GROUP BY ALL
),
rings AS (
    SELECT
        lat, lon, feature_idx, polygon_no, ring_no,
        count(*) FILTER ((y1 > lat) != (y2 > lat) AND ((x2 - x1) * (lat - y1) > (y2 - y1) * (lon - x1)) = (y2 > y1))
            % 2 = 1 AS encloses,
        bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
            AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)
            AND lat BETWEEN least(y1, y2) AND greatest(y1, y2)) AS touches
    FROM points
    JOIN read_boundaries ON lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat
    JOIN boundary_edges USING (feature_idx)
    GROUP BY ALL
),
polygons AS (
    SELECT lat, lon, feature_idx FROM rings
    GROUP BY lat, lon, feature_idx, polygon_no
    HAVING bool_and(NOT touches AND encloses = (ring_no = 1))
)
SELECT lat, lon, n_transactions, feature_idx, province, city
FROM points
LEFT JOIN (SELECT lat, lon, min(feature_idx) AS feature_idx FROM polygons GROUP BY ALL) USING (lat, lon)
LEFT JOIN read_boundaries USING (feature_idx)
