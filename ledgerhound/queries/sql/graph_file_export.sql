WITH payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT 'Customer' AS label, customer_id AS id, unnest(['name', 'email']) AS property,
       unnest([name, email]) AS value
FROM customers
UNION ALL
SELECT 'Device', device_id, unnest(['device_type', 'ip_address']), unnest([device_type, ip_address])
FROM devices
UNION ALL
SELECT 'Transaction', transaction_id, unnest(['amount', 'merchant', 'location', 'timestamp']),
       unnest([amount::VARCHAR, merchant, location, strftime(timestamp, '%Y-%m-%d %H:%M:%S.%f')])
FROM payments
UNION ALL
SELECT 'Alert', alert_id, unnest(['severity', 'description', 'created_at']),
       unnest([severity, description, strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')])
FROM alerts
