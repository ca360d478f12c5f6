WITH orphans (table_name, constraint_name, key) AS (
    SELECT 'accounts', 'customers', customer_id
    FROM accounts ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'customer_devices', 'customers', customer_id
    FROM customer_devices ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'customer_devices', 'devices', device_id
    FROM customer_devices ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'bank_transactions', 'accounts', account_id
    FROM bank_transactions ANTI JOIN accounts USING (account_id)
    UNION ALL
    SELECT 'bank_transactions', 'customers', customer_id
    FROM bank_transactions ANTI JOIN customers USING (customer_id)
    UNION ALL
    SELECT 'bank_transactions', 'devices', device_id
    FROM bank_transactions ANTI JOIN devices USING (device_id)
    UNION ALL
    SELECT 'bank_transactions', 'customer_devices', customer_id || '|' || device_id
    FROM bank_transactions ANTI JOIN customer_devices USING (customer_id, device_id)
    UNION ALL
    SELECT 'fraud_alerts', 'bank_transactions', transaction_id
    FROM fraud_alerts ANTI JOIN bank_transactions USING (transaction_id)
)
SELECT *, count(*) AS row_count FROM orphans WHERE key IS NOT NULL GROUP BY ALL
