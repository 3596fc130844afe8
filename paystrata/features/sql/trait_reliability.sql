-- uses: trait_indicators
WITH items AS (
    SELECT trait, count(*)::INT AS k, sum(variance) AS item_variance,
        bool_or(variance IS NULL OR variance = 0) AS any_constant
    FROM (SELECT trait, var_samp(z) AS variance FROM trait_indicators GROUP BY trait, indicator)
    GROUP BY trait
),
sums AS (
    SELECT trait, var_samp(round(total, 12)) AS sum_variance
    FROM (SELECT trait, sum(z) AS total FROM trait_indicators GROUP BY trait, user_id)
    GROUP BY trait
),
pairs AS (
    SELECT trait, corr(a.z, b.z) AS r
    FROM trait_indicators AS a JOIN trait_indicators AS b USING (trait, user_id)
    WHERE a.indicator < b.indicator
    GROUP BY trait, a.indicator, b.indicator
)
SELECT
    trait,
    k AS n_indicators,
    k / (k - 1) * (1 - item_variance / nullif(sum_variance, 0)) AS cronbach_alpha,
    CASE WHEN NOT any_constant THEN r END AS mean_correlation,
    (cronbach_alpha >= 0.5) IS TRUE AS reliable
FROM items JOIN sums USING (trait) JOIN (SELECT trait, avg(r) AS r FROM pairs GROUP BY trait) USING (trait)
