-- uses: city_buyers
SELECT user_id, first(city ORDER BY n_purchases DESC, city) AS city FROM city_buyers GROUP BY user_id
