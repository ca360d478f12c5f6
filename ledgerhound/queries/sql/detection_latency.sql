WITH waits AS (
    SELECT transaction_id, date_trunc('month', timestamp)::DATE AS month,
           CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS tier,
           count(alert_id) AS alerts,
           floor(min(epoch_us(created_at) - epoch_us(timestamp)) / 1000000)::BIGINT AS delay
    FROM bank_transactions LEFT JOIN fraud_alerts USING (transaction_id)
    WHERE amount > 4000 GROUP BY ALL
),
months AS (
    SELECT month, tier AS severity, count(*) AS transaction_count,
           count(*) FILTER (alerts = 0) AS unalerted_count,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS delays
    FROM waits GROUP BY ALL
)
SELECT * EXCLUDE (delays),
       delays[ceil(0.5 * len(delays))::BIGINT] AS median_seconds,
       delays[ceil(0.95 * len(delays))::BIGINT] AS p95_seconds,
       delays[-1] AS max_seconds
FROM months
