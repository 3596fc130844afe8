-- uses: versioned_segments
SELECT
    version AS year_month,
    * EXCLUDE (version),
    lag(segment_id) OVER (PARTITION BY user_id ORDER BY version) AS previous_segment_id
FROM versioned_segments
WHERE version LIKE '____-__'
