SELECT customer_id,
       CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level,
       held.*, used.*, paid.*, raised.*
FROM customers c,
LATERAL (
    SELECT count(*) AS account_count, coalesce(sum(balance), 0)::DECIMAL(22,2) AS total_balance
    FROM accounts WHERE customer_id = c.customer_id
) held,
LATERAL (SELECT count(*) AS device_count FROM customer_devices WHERE customer_id = c.customer_id) used,
LATERAL (
    SELECT count(*) AS transaction_count, coalesce(sum(amount), 0)::DECIMAL(22,2) AS total_amount,
           count(*) FILTER (is_flagged) AS flagged_count, max(timestamp) AS last_transaction_at
    FROM bank_transactions WHERE customer_id = c.customer_id
) paid,
LATERAL (
    SELECT count(*) AS alert_count, CASE
        WHEN bool_or(severity = 'Critical') THEN 'Critical'
        WHEN bool_or(severity = 'High') THEN 'High'
        WHEN bool_or(severity = 'Moderate') THEN 'Moderate'
    END AS worst_severity
    FROM bank_transactions JOIN fraud_alerts USING (transaction_id) WHERE customer_id = c.customer_id
) raised
