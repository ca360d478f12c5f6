WITH paths AS (
    SELECT c.customer_id, name, email, device_id, device_type, ip_address, transaction_id, amount,
           merchant, location, timestamp, alert_id, severity, description, created_at
    FROM customers c
    JOIN customer_devices USING (customer_id)
    JOIN devices USING (device_id)
    JOIN bank_transactions USING (device_id)
    JOIN fraud_alerts USING (transaction_id)
)
SELECT severity, created_at, amount, merchant, location FROM paths
