SELECT 'vi_alerts_per_week' AS view_name, year(created_at)::VARCHAR AS key_1,
       ((dayofyear(created_at) + dayofweek(date_trunc('year', created_at)) - 1) // 7 + 1)::VARCHAR AS key_2,
       count(*) AS total
FROM fraud_alerts GROUP BY ALL
UNION ALL
SELECT 'vi_risk_score_buckets',
       CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END, NULL, count(*)
FROM customers GROUP BY ALL
UNION ALL
SELECT 'vi_suspicious_activity_heatmap', merchant, location, count(*)
FROM bank_transactions WHERE is_flagged GROUP BY ALL
UNION ALL
SELECT 'vi_flagged_transactions_summary', account_type, severity, count(*)
FROM bank_transactions
JOIN customers USING (customer_id)
JOIN accounts USING (account_id)
LEFT JOIN fraud_alerts USING (transaction_id)
WHERE is_flagged GROUP BY ALL
