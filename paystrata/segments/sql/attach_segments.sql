-- uses: labelled_users
SELECT transaction_id, user_id, transaction_date, transaction_status_clean, net_amount, segment_id, segment_label
FROM enriched_payments LEFT JOIN labelled_users USING (user_id)
