WITH links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT customer_id AS src, device_id AS dst, 'USES' AS relationship FROM links
UNION ALL SELECT device_id, transaction_id, 'USED_IN' FROM payments
UNION ALL SELECT transaction_id, alert_id, 'TRIGGERED' FROM alerts
