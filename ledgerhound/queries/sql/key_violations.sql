WITH people AS (FROM customers UNION ALL BY NAME FROM customer_feed),
held (table_name, constraint_name, key) AS (
    SELECT 'customers', 'primary_key', customer_id FROM people
    UNION ALL SELECT 'customers', 'unique_email', lower(rtrim(email, ' ')) FROM people
    UNION ALL SELECT 'accounts', 'primary_key', account_id FROM accounts
    UNION ALL SELECT 'devices', 'primary_key', device_id FROM devices
    UNION ALL SELECT 'customer_devices', 'primary_key', customer_id || '|' || device_id FROM customer_devices
    UNION ALL SELECT 'bank_transactions', 'primary_key', transaction_id FROM bank_transactions
    UNION ALL SELECT 'bank_transactions', 'primary_key', transaction_id FROM transaction_feed
    UNION ALL SELECT 'fraud_alerts', 'primary_key', alert_id FROM fraud_alerts
)
SELECT *, count(*) AS row_count FROM held WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) > 1
