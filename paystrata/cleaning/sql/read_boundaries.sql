-- uses: boundary_edges
WITH typed AS (
    SELECT *, CASE type_2 WHEN 'Kotamadya' THEN 'Kota' WHEN 'Unknown' THEN 'Kabupaten' ELSE type_2 END AS city_type
    FROM admin_boundaries
)
SELECT
    feature_idx,
    coalesce(province, name_1) AS province,
    CASE WHEN regexp_matches(name_2, '^(Kota|Kabupaten) ') THEN '' WHEN city_type = 'Kota' THEN 'Kota '
        ELSE 'Kabupaten ' END || name_2 AS city,
    city_type,
    count(DISTINCT polygon_no) AS n_polygons,
    count(DISTINCT (polygon_no, ring_no)) FILTER (ring_no > 1) AS n_holes,
    count(x1) AS n_points,
    min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
FROM typed LEFT JOIN province_aliases USING (name_1) LEFT JOIN boundary_edges USING (feature_idx)
GROUP BY ALL
