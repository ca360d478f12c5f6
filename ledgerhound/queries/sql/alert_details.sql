SELECT alert_id, transaction_id, severity, description, created_at, customer_id,
       name AS customer_name, email AS customer_email, amount, timestamp
FROM fraud_alerts JOIN bank_transactions USING (transaction_id) JOIN customers USING (customer_id)
ORDER BY created_at DESC NULLS LAST
