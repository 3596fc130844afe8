-- uses: blank_rate_by_dimension, user_time_patterns
WITH cells(variable, value) AS (
    SELECT 'lat', lat FROM inspected_payments
    UNION ALL SELECT 'lon', lon FROM inspected_payments
    UNION ALL SELECT 'daily_blank_share', blank_share FROM blank_rate_by_dimension WHERE dimension = 'day'
    UNION ALL SELECT 'lebaran_lift', lebaran_lift FROM user_time_patterns
    UNION ALL SELECT unnest(['lat', 'lon', 'daily_blank_share', 'lebaran_lift']), NULL
)
SELECT
    variable, count(x) AS n, count(*) FILTER (isinf(value)) AS n_infinite,
    avg(x) AS mean_value, stddev_samp(x) AS sd_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
    max(x) AS max_value
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS x FROM cells)
GROUP BY variable
