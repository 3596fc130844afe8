-- uses: user_payments
WITH android AS (SELECT user_id, os_major FROM user_payments WHERE os_family = 'Android' AND os_major IS NOT NULL),
versions AS (
    SELECT
        os_major,
        count(DISTINCT user_id) AS n_users,
        sum(count(DISTINCT user_id)) OVER (ORDER BY os_major DESC)
            / (SELECT count(DISTINCT user_id) FROM android) AS coverage,
        (SELECT count(DISTINCT user_id) FROM android AS newer WHERE newer.os_major >= android.os_major)
            / (SELECT count(DISTINCT user_id) FROM android) AS distinct_coverage
    FROM android
    GROUP BY os_major
)
SELECT
    os_major, n_users, coverage,
    (SELECT min(os_major) FROM versions WHERE coverage >= 0.9) AS recommended_min_version,
    distinct_coverage,
    (SELECT max(os_major) FROM versions WHERE distinct_coverage >= 0.9) AS highest_version_meeting_target
FROM versions
