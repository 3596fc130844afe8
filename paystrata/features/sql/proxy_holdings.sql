-- uses: life_stage_proxies, gender_lean
-- One row per user and telling proxy value, saying whether the user holds it.
WITH listed AS (
    SELECT
        user_id,
        [education_signal, working_status_estimate, marital_family_proxy, gender_lean_signal, age_bracket_estimate]
            AS held,
        unnest(['likely_in_tertiary_education', 'likely_employed_regular_income', 'family_proxy_likely', 'female_lean',
            'male_lean', '18-24 (student-leaning)', '25-45 (parent-leaning)']) AS proxy_value,
        unnest(range(7)) AS position
    FROM life_stage_proxies JOIN gender_lean USING (user_id)
)
SELECT user_id, proxy_value, position, list_contains(held, proxy_value) AS holds FROM listed
