SELECT transaction_id, t.customer_id, name AS customer_name, email, risk_score, account_id, account_type,
       device_id, amount, merchant, location, timestamp, reason, severity, created_at AS alert_created_at
FROM bank_transactions t
JOIN customers USING (customer_id)
JOIN accounts USING (account_id)
LEFT JOIN fraud_alerts USING (transaction_id)
WHERE is_flagged
