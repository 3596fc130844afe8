-- uses: labelled_users, proxy_holdings
WITH inside AS (
    SELECT segment_id, segment_label, proxy_value, position, count(*) FILTER (holds) AS holders, count(*) AS users
    FROM labelled_users JOIN proxy_holdings USING (user_id)
    GROUP BY ALL
),
overall AS (
    SELECT proxy_value, count(*) FILTER (holds) AS all_holders, count(*) AS all_users FROM proxy_holdings GROUP BY ALL
),
factors AS (
    SELECT *, (holders * all_users) / (users * all_holders) AS factor
    FROM inside JOIN overall USING (proxy_value)
    WHERE holders > 0 AND 10 * holders * all_users >= 13 * users * all_holders
)
SELECT
    segment_id,
    (row_number() OVER (PARTITION BY segment_id ORDER BY factor DESC, position))::INT AS factor_rank,
    segment_label, proxy_value, holders / users AS segment_share, all_holders / all_users AS global_share, factor
FROM factors
QUALIFY factor_rank <= 2
