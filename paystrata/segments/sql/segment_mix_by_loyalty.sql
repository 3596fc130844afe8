-- uses: labelled_users
SELECT
    if(loyalty_member, 'members', 'non_members') AS loyalty_group,
    segment_label,
    count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY loyalty_member) AS share
FROM labelled_users JOIN user_payment_promo USING (user_id)
GROUP BY loyalty_member, segment_label
