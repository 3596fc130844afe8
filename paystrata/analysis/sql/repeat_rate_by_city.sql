-- uses: city_buyers
SELECT
    city,
    sum(n_purchases)::BIGINT AS n_transactions,
    count(*) AS n_users,
    count(*) FILTER (n_purchases > 1) AS n_repeat_users,
    n_repeat_users / n_users AS repeat_rate
FROM city_buyers
GROUP BY city
