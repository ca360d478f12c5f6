WITH paths AS (
    SELECT c.customer_id, name, email, device_id, device_type, ip_address, transaction_id, amount,
           merchant, location, timestamp, alert_id, severity, description, created_at
    FROM customers c
    JOIN customer_devices USING (customer_id)
    JOIN devices USING (device_id)
    JOIN bank_transactions USING (device_id)
    JOIN fraud_alerts USING (transaction_id)
),
payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT 'top_customers' AS report, name AS key_1, NULL AS key_2, total
FROM (SELECT name, count(*) AS total FROM paths GROUP BY name ORDER BY total DESC, name LIMIT 5)
UNION ALL
SELECT 'distribution', severity, NULL, count(*) FROM alerts GROUP BY ALL
UNION ALL
SELECT 'severity_chart', severity, NULL, count(alert_id)
FROM (VALUES (1, 'Moderate'), (2, 'High'), (3, 'Critical')) bars (position, severity)
LEFT JOIN paths USING (severity) GROUP BY ALL
UNION ALL
SELECT 'daily_chart', strftime(created_at, '%Y-%m-%d'), NULL, count(*)
FROM paths WHERE created_at IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'heatmap_chart', merchant, location, count(*)
FROM paths WHERE merchant IS NOT NULL AND location IS NOT NULL AND severity IS NOT NULL GROUP BY ALL
