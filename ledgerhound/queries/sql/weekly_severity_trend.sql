WITH rated AS (
    SELECT alert_id, severity, created_at::DATE - dayofweek(created_at)::INT AS week_start
    FROM fraud_alerts WHERE created_at IS NOT NULL AND severity IN ('Moderate', 'High', 'Critical')
),
weeks AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS))::DATE AS week_start
    FROM rated
),
series AS (
    SELECT week_start, severity, count(alert_id) AS alert_count
    FROM (SELECT *, unnest(['Moderate', 'High', 'Critical']) AS severity FROM weeks)
    LEFT JOIN rated USING (week_start, severity) GROUP BY ALL
)
SELECT *, alert_count - lag(alert_count) OVER (PARTITION BY severity ORDER BY week_start) AS change,
       avg(alert_count) OVER (PARTITION BY severity ORDER BY week_start ROWS 3 PRECEDING) AS mean_4_weeks
FROM series
