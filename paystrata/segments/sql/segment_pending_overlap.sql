-- uses: labelled_users
SELECT segment_label, count(*) AS n_users, count(*) FILTER (all_blank) AS n_all_pending,
    avg(all_blank::INT) AS all_pending_share
FROM labelled_users
JOIN (SELECT user_id, bool_and(is_blank) AS all_blank FROM user_payments GROUP BY ALL) USING (user_id)
GROUP BY segment_label
