WITH links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT 'Customer' AS element, 'node' AS kind, count(*) AS total, NULL AS sources, NULL AS targets
FROM customers
UNION ALL SELECT 'Device', 'node', count(*), NULL, NULL FROM devices
UNION ALL SELECT 'Transaction', 'node', count(*), NULL, NULL FROM payments
UNION ALL SELECT 'Alert', 'node', count(*), NULL, NULL FROM alerts
UNION ALL
SELECT 'USES', 'edge', count(*), count(DISTINCT customer_id), count(DISTINCT device_id) FROM links
UNION ALL
SELECT 'USED_IN', 'edge', count(*), count(DISTINCT device_id), count(*) FROM payments
UNION ALL
SELECT 'TRIGGERED', 'edge', count(*), count(DISTINCT transaction_id), count(*) FROM alerts
