WITH paths AS (
    SELECT c.customer_id, name, email, device_id, device_type, ip_address, transaction_id, amount,
           merchant, location, timestamp, alert_id, severity, description, created_at
    FROM customers c
    JOIN customer_devices USING (customer_id)
    JOIN devices USING (device_id)
    JOIN bank_transactions USING (device_id)
    JOIN fraud_alerts USING (transaction_id)
),
placed AS (FROM paths WHERE merchant IS NOT NULL AND location IS NOT NULL),
grid AS (
    SELECT merchant, unnest((SELECT list(DISTINCT location) FROM placed)) AS location
    FROM (SELECT DISTINCT merchant FROM placed)
)
SELECT merchant, location, count(severity) AS alert_count
FROM grid LEFT JOIN placed USING (merchant, location) GROUP BY ALL
