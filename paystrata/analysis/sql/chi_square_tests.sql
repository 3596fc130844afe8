-- uses: repeat_rate_by_city, never_promo_by_city
-- The upper tail is a finite sum, plus for odd degrees of freedom the error function as Craig's integral.
WITH groups(test, label, yes, no) AS (
    SELECT 'repeat', city, n_repeat_users, n_users - n_repeat_users FROM repeat_rate_by_city
    UNION ALL
    SELECT 'promo', city, n_never, n_users - n_never FROM never_promo_by_city
    UNION ALL
    SELECT
        'notes', (is_refunded IS TRUE)::VARCHAR,
        count(*) FILTER (transaction_notes), count(*) FILTER (transaction_notes IS NOT TRUE)
    FROM enriched_payments WHERE merchant_rating_clean IS NOT NULL GROUP BY ALL
),
cells AS (
    SELECT
        *,
        sum(observed) OVER (PARTITION BY test, label) * sum(observed) OVER (PARTITION BY test, outcome)
            / sum(observed) OVER (PARTITION BY test) AS expected
    FROM groups UNPIVOT (observed FOR outcome IN (yes, no))
    QUALIFY expected > 0
),
shapes AS (
    SELECT
        test, sum(observed)::BIGINT AS n, count(DISTINCT label) AS n_groups,
        (n_groups - 1) * (count(DISTINCT outcome) - 1) AS dof
    FROM cells
    GROUP BY test
),
statistics AS (
    SELECT
        test, n, n_groups, sum(greatest(abs(observed - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected) AS chi2, dof
    FROM cells JOIN shapes USING (test)
    GROUP BY ALL
)
SELECT
    *,
    CASE WHEN dof = 0 OR chi2 = 0 THEN 1 ELSE
        dof % 2 * list_avg([exp(-chi2 / 2 / sin((i + 0.5) * pi() / 200000) ** 2) FOR i IN range(100000)])
        + coalesce(list_sum(
            [exp(j / 2 * ln(chi2 / 2) - chi2 / 2 - lgamma(j / 2 + 1)) FOR j IN range(dof % 2, dof, 2)]), 0)
        END AS p_value,
    CASE WHEN dof > 0 THEN sqrt(chi2 / n) END AS cramers_v
FROM statistics
