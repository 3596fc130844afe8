-- uses: trait_indicators
WITH raw AS (SELECT user_id, trait, avg(z) AS raw, round(avg(z), 9) AS ranked FROM trait_indicators GROUP BY ALL),
scores AS (
    SELECT
        user_id, trait, raw,
        100 * (rank() OVER (PARTITION BY trait ORDER BY ranked) + (count(*) OVER (PARTITION BY trait, ranked) - 1) / 2)
            / count(*) OVER (PARTITION BY trait) AS score
    FROM raw
)
PIVOT scores
ON trait IN ('openness', 'conscientiousness', 'extraversion', 'agreeableness', 'neuroticism')
USING first(raw) AS raw, first(score) AS score
GROUP BY user_id
