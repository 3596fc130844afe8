-- uses: category_signals, user_activity, user_time_patterns, user_payment_promo, user_geography
SELECT
    user_id,
    CASE WHEN parental_signal_count > 0 THEN '25-45 (parent-leaning)'
        WHEN student_signal_count > 0 THEN '18-24 (student-leaning)' ELSE 'unknown_adult' END AS age_bracket_estimate,
    CASE WHEN parental_signal_count > 0 THEN parental_signal_confidence
        WHEN student_signal_count > 0 THEN student_signal_confidence ELSE 'none' END AS age_bracket_confidence,
    if(student_signal_count > 0, 'likely_in_tertiary_education', 'no_signal') AS education_signal,
    if(student_signal_count > 0, student_signal_confidence, 'none') AS education_confidence,
    CASE WHEN n_valid_purchases < 5 THEN 'insufficient_signal'
        WHEN payday_share >= 0.3 AND weekend_share <= 0.5 THEN 'likely_employed_regular_income'
        ELSE 'irregular_or_unknown' END AS working_status_estimate,
    if(working_status_estimate = 'likely_employed_regular_income', 'low', 'none') AS working_status_confidence,
    if(loyalty_member AND parental_signal_count > 0 AND primary_city_share >= 0.5, 'family_proxy_likely', 'no_signal')
        AS marital_family_proxy,
    if(marital_family_proxy = 'no_signal', 'none', 'low') AS marital_family_confidence
FROM category_signals
JOIN user_activity USING (user_id) JOIN user_time_patterns USING (user_id)
JOIN user_payment_promo USING (user_id) JOIN user_geography USING (user_id)
