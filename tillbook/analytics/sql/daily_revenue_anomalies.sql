WITH daily AS (
    SELECT day, coalesce(sum(net), 0) AS net FROM calendar_day LEFT JOIN sale ON order_date = day GROUP BY ALL
),
baseline AS (
    SELECT daily.day, avg(earlier.net) AS mean, stddev_samp(earlier.net) AS spread
    FROM daily JOIN daily earlier ON earlier.day BETWEEN daily.day - 28 AND daily.day - 1
    GROUP BY ALL HAVING count(*) = 28
)
SELECT
    day AS order_date, net AS net_revenue, mean AS baseline_mean, spread AS baseline_stddev,
    (net - mean) / nullif(spread, 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'spike' WHEN z_score < -3 THEN 'drop' ELSE 'none' END AS anomaly
FROM daily LEFT JOIN baseline USING (day)
