-- uses: user_payments
SELECT
    user_id,
    coalesce(sum(net), 0) AS total_net_amount,
    if(bool_or(is_valid_purchase), avg(net), 0) AS avg_net_amount,
    if(bool_or(is_valid_purchase), median(net), 0) AS median_net_amount,
    if(bool_or(is_valid_purchase), max(net), 0) AS max_net_amount,
    if(avg_net_amount = 0, 0, stddev_samp(net) / avg(net)) AS cv_net_amount
FROM (SELECT *, CASE WHEN is_valid_purchase THEN net_amount END AS net FROM user_payments)
GROUP BY user_id
