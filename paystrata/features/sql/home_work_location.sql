-- uses: user_geography
WITH weekdays AS (
    SELECT user_id, city, count(*) AS n
    FROM located_payments
    WHERE is_completed AND is_refunded IS NOT TRUE AND city IS NOT NULL AND (isodow(transaction_date) >= 6) IS NOT TRUE
    GROUP BY ALL
),
usual AS (
    SELECT user_id, first(city ORDER BY n DESC, city) AS city, max(n) / sum(n) AS share FROM weekdays GROUP BY ALL
)
SELECT
    user_id,
    primary_city AS home_city_estimate,
    CASE WHEN primary_city_share >= 0.8 THEN 'high' WHEN primary_city_share >= 0.5 THEN 'medium' ELSE 'low' END
        AS home_city_confidence,
    if(NOT is_multi_city OR city IS NULL, primary_city, city) AS work_location_estimate,
    CASE WHEN NOT is_multi_city THEN 'low' WHEN city IS NULL THEN 'none' WHEN city = primary_city THEN 'low'
        WHEN share >= 0.7 THEN 'high' WHEN share >= 0.5 THEN 'medium' ELSE 'low' END AS work_location_confidence
FROM user_geography LEFT JOIN usual USING (user_id)
