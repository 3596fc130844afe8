-- uses: enriched_payments
SELECT factor, level, count(*) AS n, avg(rating) AS mean_rating
FROM (
    SELECT merchant_rating_clean AS rating, payment_method, mcc_group, discount_applied::VARCHAR AS discount_applied
    FROM enriched_payments
    WHERE merchant_rating_clean IS NOT NULL
) UNPIVOT (level FOR factor IN (payment_method, mcc_group, discount_applied))
GROUP BY ALL
