-- uses: labelled_users
SELECT
    segment_label,
    (row_number() OVER (PARTITION BY segment_label ORDER BY count(*) DESC, mcc_group))::INT AS group_rank,
    mcc_group,
    count(*) AS n_transactions,
    count(*) / sum(count(*)) OVER (PARTITION BY segment_label) AS share
FROM user_payments JOIN labelled_users USING (user_id)
WHERE is_valid_purchase
GROUP BY segment_label, mcc_group
QUALIFY group_rank <= 2
