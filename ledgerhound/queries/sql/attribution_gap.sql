WITH links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
alerts AS (FROM fraud_alerts JOIN bank_transactions USING (transaction_id)),
as_payer AS (SELECT customer_id, alert_id, true AS paid FROM alerts SEMI JOIN customers USING (customer_id)),
as_user AS (SELECT l.customer_id, alert_id, true AS used FROM alerts JOIN links l USING (device_id))
SELECT customer_id, count(paid) AS payer_alerts, count(used) AS device_alerts,
       count(paid AND used) AS both_alerts
FROM as_payer FULL JOIN as_user USING (customer_id, alert_id)
GROUP BY customer_id HAVING both_alerts < count(*)
