WITH due AS (FROM bank_transactions ANTI JOIN fraud_alerts USING (transaction_id) WHERE amount > 4000),
payments AS (
    SELECT * REPLACE (is_flagged OR transaction_id IN (SELECT transaction_id FROM due) AS is_flagged)
    FROM bank_transactions
),
alerts AS (
    SELECT transaction_id, created_at, severity FROM fraud_alerts
    UNION ALL
    SELECT transaction_id, TIMESTAMP '2026-03-01 00:00:00',
           CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END
    FROM due
)
SELECT 'vi_alerts_per_week' AS view_name, year(created_at)::VARCHAR AS key_1,
       ((dayofyear(created_at) + dayofweek(date_trunc('year', created_at)) - 1) // 7 + 1)::VARCHAR AS key_2,
       count(*) AS total
FROM alerts GROUP BY ALL
UNION ALL
SELECT 'vi_risk_score_buckets',
       CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END, NULL, count(*)
FROM customers GROUP BY ALL
UNION ALL
SELECT 'vi_suspicious_activity_heatmap', merchant, location, count(*)
FROM payments WHERE is_flagged GROUP BY ALL
UNION ALL
SELECT 'vi_flagged_transactions_summary', account_type, severity, count(*)
FROM payments
JOIN customers USING (customer_id)
JOIN accounts USING (account_id)
LEFT JOIN alerts USING (transaction_id)
WHERE is_flagged GROUP BY ALL
