WITH payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT 'Customer' AS label, customer_id AS id, name, email FROM customers
UNION ALL BY NAME
SELECT 'Device' AS label, device_id AS id, device_type, ip_address FROM devices
UNION ALL BY NAME
SELECT 'Transaction' AS label, transaction_id AS id, amount, merchant, location, timestamp FROM payments
UNION ALL BY NAME
SELECT 'Alert' AS label, alert_id AS id, severity, description, created_at FROM alerts
