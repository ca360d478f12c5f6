SELECT alert_id, t.customer_id,
       count(*) FILTER (o.timestamp < t.timestamp) AS count_before,
       sum(if(o.timestamp < t.timestamp, o.amount, 0))::DECIMAL(22,2) AS amount_before,
       count(*) FILTER (o.timestamp > t.timestamp) AS count_after,
       sum(if(o.timestamp > t.timestamp, o.amount, 0))::DECIMAL(22,2) AS amount_after
FROM fraud_alerts
JOIN bank_transactions t USING (transaction_id)
JOIN bank_transactions o ON o.customer_id = t.customer_id
 AND o.timestamp BETWEEN t.timestamp - INTERVAL 24 HOURS AND t.timestamp + INTERVAL 24 HOURS
GROUP BY ALL
