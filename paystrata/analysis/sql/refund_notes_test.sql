-- uses: chi_square_tests
WITH cells AS (
    SELECT
        count(*) FILTER (is_refunded IS NOT TRUE AND transaction_notes IS NOT TRUE) AS n_neither,
        count(*) FILTER (is_refunded IS NOT TRUE AND transaction_notes) AS n_notes_only,
        count(*) FILTER (is_refunded AND transaction_notes IS NOT TRUE) AS n_refund_only,
        count(*) FILTER (is_refunded AND transaction_notes) AS n_both
    FROM enriched_payments
    WHERE merchant_rating_clean IS NOT NULL
)
SELECT cells.*, chi2, p_value, cramers_v FROM cells LEFT JOIN chi_square_tests ON test = 'notes' AND dof = 1
