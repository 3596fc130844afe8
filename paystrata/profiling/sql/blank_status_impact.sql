-- uses: versioned_segments
WITH usual AS (SELECT user_id, segment_id AS usual_id FROM versioned_segments WHERE version = 'keep_pending')
SELECT
    policy,
    (SELECT count(*) FROM versioned_payments WHERE version = policy) AS n_transactions,
    (SELECT count(*) FROM versioned_segments WHERE version = policy) AS n_users,
    (SELECT avg(is_failed::INT) FROM versioned_payments WHERE version = policy) AS failure_rate,
    (SELECT avg(users.failure_rate) FROM versioned_segments AS users WHERE version = policy) AS mean_user_failure_rate,
    (SELECT count(*) FROM usual WHERE user_id NOT IN (SELECT user_id FROM versioned_segments WHERE version = policy))
        AS n_users_lost,
    (SELECT count(*) FROM versioned_segments JOIN usual USING (user_id)
        WHERE version = policy AND segment_id != usual_id) AS n_users_moved
FROM (VALUES ('keep_pending'), ('drop'), ('as_failed')) AS policies (policy)
