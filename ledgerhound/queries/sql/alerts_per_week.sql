SELECT year(created_at)::INT AS year,
       ((dayofyear(created_at) + dayofweek(date_trunc('year', created_at)) - 1) // 7 + 1)::INT AS week,
       count(*) AS total_alerts
FROM fraud_alerts GROUP BY ALL
