-- uses: labelled_users
SELECT segment_label, n_valid_purchases, count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY segment_label) AS share
FROM labelled_users JOIN user_activity USING (user_id)
GROUP BY segment_label, n_valid_purchases
