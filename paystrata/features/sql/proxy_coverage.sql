-- uses: build_user_features, proxy_holdings
SELECT 'coverage' AS section, item, count(*) FILTER (tier != 'none') AS n_users, avg((tier != 'none')::INT) AS share
FROM (SELECT COLUMNS('_confidence$') FROM build_user_features) UNPIVOT (tier FOR item IN (COLUMNS(*)))
WHERE item NOT IN ('student_signal_confidence', 'active_lifestyle_signal_confidence')
GROUP BY item
UNION ALL
SELECT 'income_tier', income_proxy_tier, count(*), count(*) / sum(count(*)) OVER ()
FROM income_tier GROUP BY income_proxy_tier
UNION ALL
SELECT 'global_rate', proxy_value, count(*) FILTER (holds), avg(holds::INT) FROM proxy_holdings GROUP BY proxy_value
