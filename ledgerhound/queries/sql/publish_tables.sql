WITH declared (table_name, names) AS (
    VALUES
        ('customers', ['customer_id', 'name', 'email', 'join_date', 'risk_score']),
        ('accounts', ['account_id', 'customer_id', 'account_type', 'balance']),
        ('devices', ['device_id', 'device_type', 'ip_address']),
        ('customer_devices', ['customer_id', 'device_id']),
        ('bank_transactions', ['transaction_id', 'account_id', 'customer_id', 'device_id', 'amount',
            'merchant', 'location', 'timestamp', 'is_flagged', 'reason']),
        ('fraud_alerts', ['alert_id', 'transaction_id', 'severity', 'description', 'created_at'])
),
stored (table_name, content) AS (
    SELECT 'customers', to_json(t) FROM customers t
    UNION ALL SELECT 'accounts', to_json(t) FROM accounts t
    UNION ALL SELECT 'devices', to_json(t) FROM devices t
    UNION ALL SELECT 'customer_devices', to_json(t) FROM customer_devices t
    UNION ALL SELECT 'bank_transactions', to_json(t) FROM bank_transactions t
    UNION ALL SELECT 'fraud_alerts', to_json(t) FROM fraud_alerts t
)
SELECT table_name, column_name, position::INT AS position, count(content) AS row_count,
       count(content) - count(content ->> column_name) AS null_count,
       count(DISTINCT content ->> column_name) AS distinct_count
FROM (SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1) AS position FROM declared)
LEFT JOIN stored USING (table_name)
GROUP BY ALL
