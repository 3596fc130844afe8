-- uses: inspected_payments
SELECT transaction_id, user_id, COLUMNS(lambda c: c LIKE 'dq_%' AND c NOT LIKE 'dq_geo%'), merchant_rating_clean
FROM inspected_payments
