-- uses: user_activity, user_value, user_payment_promo
SELECT
    if(loyalty_member, 'members', 'non_members') AS loyalty_group,
    count(*) AS n_users,
    avg(n_transactions) AS avg_n_transactions,
    avg(total_net_amount) AS avg_total_net_amount,
    avg(active_months) AS avg_active_months
FROM user_activity JOIN user_value USING (user_id) JOIN user_payment_promo USING (user_id)
GROUP BY loyalty_member
