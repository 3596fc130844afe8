-- uses: labelled_users
SELECT
    segment_label,
    count(*) AS n_users,
    count(*) / sum(count(*)) OVER () AS share_of_users,
    avg(avg_net_amount) AS mean_avg_net_amount,
    (row_number() OVER (ORDER BY count(*) DESC, segment_label))::INT AS size_rank
FROM labelled_users JOIN user_value USING (user_id)
GROUP BY segment_label
