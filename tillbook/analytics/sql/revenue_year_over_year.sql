WITH month AS (
    SELECT date_trunc('month', day) AS start, coalesce(sum(net), 0) AS net
    FROM calendar_day LEFT JOIN sale ON order_date = day GROUP BY ALL
)
SELECT
    strftime(month.start, '%Y-%m') AS order_month,
    month.net AS net_revenue,
    earlier.net AS prior_year_net,
    round(
        (((month.net - earlier.net) * 10000000)::HUGEINT // nullif(earlier.net * 100, 0)::HUGEINT) * 0.001, 2
    ) AS yoy_pct,
    sum(month.net) OVER (PARTITION BY year(month.start) ORDER BY month.start) AS year_to_date_net
FROM month LEFT JOIN month earlier ON earlier.start + INTERVAL 1 YEAR = month.start
