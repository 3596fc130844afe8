-- uses: user_payments
WITH users AS (
    SELECT CASE avg(is_blank::INT) WHEN 1 THEN 'all_pending' WHEN 0 THEN 'no_pending' ELSE 'mixed' END AS pending_class
    FROM user_payments
    GROUP BY user_id
)
SELECT pending_class, count(*) AS n_users, count(*) / sum(count(*)) OVER () AS share FROM users GROUP BY pending_class
