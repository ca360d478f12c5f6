WITH links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
payments AS (SELECT * FROM bank_transactions SEMI JOIN devices USING (device_id)),
alerts AS (SELECT * FROM fraud_alerts SEMI JOIN payments USING (transaction_id))
SELECT 'customer_devices' AS table_name, customer_id || '|' || device_id AS key,
       if(customer_id IN (SELECT customer_id FROM customers), 'unknown_device', 'unknown_customer') AS reason
FROM customer_devices ANTI JOIN links USING (customer_id, device_id)
UNION ALL
SELECT 'bank_transactions', transaction_id, if(device_id IS NULL, 'null_device', 'unknown_device')
FROM bank_transactions ANTI JOIN payments USING (transaction_id)
UNION ALL
SELECT 'fraud_alerts', alert_id, CASE
    WHEN transaction_id IS NULL THEN 'null_transaction'
    WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'skipped_transaction'
    ELSE 'unknown_transaction'
END
FROM fraud_alerts ANTI JOIN alerts USING (alert_id)
