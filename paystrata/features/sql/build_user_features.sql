-- uses: user_devices, trait_scores, home_work_location, income_tier, gender_lean, life_stage_proxies
SELECT * EXCLUDE (n_gaps, lean_score, n_supporting)
FROM user_activity
JOIN user_burstiness USING (user_id)
JOIN user_value USING (user_id)
JOIN user_diversity USING (user_id)
JOIN user_category_shares USING (user_id)
JOIN user_geography USING (user_id)
JOIN user_payment_promo USING (user_id)
JOIN user_quality USING (user_id)
JOIN user_time_patterns USING (user_id)
JOIN user_devices USING (user_id)
JOIN trait_scores USING (user_id)
JOIN category_signals USING (user_id)
JOIN home_work_location USING (user_id)
JOIN (SELECT user_id, income_proxy_tier FROM income_tier) USING (user_id)
JOIN gender_lean USING (user_id)
JOIN life_stage_proxies USING (user_id)
