-- uses: enriched_payments
-- The upper tail is a finite sum, plus for odd degrees of freedom the error function as Craig's integral.
WITH counts AS (SELECT mcc_group, transaction_status_clean, count(*) AS observed FROM enriched_payments GROUP BY ALL),
groups AS (SELECT mcc_group, sum(observed) AS n_group FROM counts GROUP BY ALL),
statuses AS (SELECT transaction_status_clean, sum(observed) AS n_status FROM counts GROUP BY ALL),
shape AS (
    SELECT sum(observed)::BIGINT AS n_total, count(DISTINCT mcc_group) AS r,
        count(DISTINCT transaction_status_clean) AS c, (r - 1) * (c - 1) AS dof
    FROM counts
),
cells AS (
    SELECT *, coalesce(observed, 0) AS n, n_group * n_status / n_total AS expected
    FROM groups CROSS JOIN statuses CROSS JOIN shape LEFT JOIN counts USING (mcc_group, transaction_status_clean)
),
statistic AS (
    SELECT dof, sum(greatest(abs(n - expected) - if(dof = 1, 0.5, 0), 0) ** 2 / expected) AS chi2 FROM cells GROUP BY dof
),
test AS (
    SELECT *, CASE WHEN dof = 0 OR chi2 = 0 THEN 1 ELSE
        dof % 2 * list_avg([exp(-chi2 / 2 / sin((i + 0.5) * pi() / 200000) ** 2) FOR i IN range(100000)])
        + coalesce(list_sum(
            [exp(j / 2 * ln(chi2 / 2) - chi2 / 2 - lgamma(j / 2 + 1)) FOR j IN range(dof % 2, dof, 2)]), 0)
        END AS p_value
    FROM statistic
)
SELECT mcc_group, transaction_status_clean, n, n / n_group AS row_share, expected, n_total, chi2, dof, p_value,
    CASE WHEN dof > 0 THEN sqrt(chi2 / (n_total * (least(r, c) - 1))) END AS cramers_v, p_value < 0.05 AS significant
FROM cells JOIN test USING (dof)
