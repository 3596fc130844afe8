-- uses: user_activity, user_devices
WITH top AS (
    SELECT user_id FROM user_activity
    QUALIFY row_number() OVER (ORDER BY n_transactions DESC, user_id) <= count(*) OVER () // 10
)
SELECT os_family, count(*) AS n_users, count(*) / sum(count(*)) OVER () AS share
FROM top JOIN user_devices USING (user_id)
WHERE os_family IS NOT NULL
GROUP BY os_family
