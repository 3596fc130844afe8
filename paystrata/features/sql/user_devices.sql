-- uses: user_payments
WITH counts AS (
    SELECT user_id, kind, value, count(*) AS n
    FROM (SELECT user_id, os_family, device_type, os_version FROM user_payments)
        UNPIVOT (value FOR kind IN (os_family, device_type, os_version))
    GROUP BY ALL
)
SELECT
    user_id,
    first(value ORDER BY n DESC, value) FILTER (kind = 'os_family') AS os_family,
    first(value ORDER BY n DESC, value) FILTER (kind = 'device_type') AS device_type,
    first(value ORDER BY n DESC, value) FILTER (kind = 'os_version') AS os_version,
    is_legacy_os
FROM (SELECT user_id, bool_or(info_legacy_os IS TRUE) AS is_legacy_os FROM user_payments GROUP BY ALL)
LEFT JOIN counts USING (user_id)
GROUP BY user_id, is_legacy_os
