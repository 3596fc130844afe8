-- uses: located_payments
WITH counts AS (
    SELECT user_id, kind, place, count(*) AS n
    FROM (SELECT user_id, city, province, region_group FROM located_payments)
        UNPIVOT (place FOR kind IN (city, province, region_group))
    GROUP BY ALL
)
SELECT
    user_id,
    first(place ORDER BY n DESC, place) FILTER (kind = 'city') AS primary_city,
    first(place ORDER BY n DESC, place) FILTER (kind = 'province') AS primary_province,
    first(place ORDER BY n DESC, place) FILTER (kind = 'region_group') AS primary_region_group,
    coalesce(max(n) FILTER (kind = 'city'), 0) / n_rows AS primary_city_share,
    count(*) FILTER (kind = 'city') AS n_cities,
    count(*) FILTER (kind = 'province') AS n_provinces,
    n_cities > 1 AS is_multi_city,
    n_provinces > 1 AS is_multi_province
FROM (SELECT user_id, count(*) AS n_rows FROM located_payments WHERE user_id IS NOT NULL GROUP BY ALL)
LEFT JOIN counts USING (user_id)
GROUP BY user_id, n_rows
