-- uses: enriched_payments
SELECT * FROM enriched_payments WHERE user_id IS NOT NULL
