-- uses: enriched_payments
SELECT
    os_family,
    count(DISTINCT user_id) FILTER (is_valid_purchase) AS n_users,
    coalesce(sum(net_amount) FILTER (is_valid_purchase), 0) AS gmv,
    avg(is_failed::INT) AS failure_rate
FROM enriched_payments
WHERE os_family IS NOT NULL
GROUP BY os_family
HAVING bool_or(is_valid_purchase)
