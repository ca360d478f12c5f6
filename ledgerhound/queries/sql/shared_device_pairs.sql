WITH links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
device_alerts AS (
    SELECT device_id, count(*) AS alerts
    FROM bank_transactions JOIN fraud_alerts USING (transaction_id) GROUP BY ALL
),
users AS (SELECT *, count(*) OVER (PARTITION BY customer_id) AS owned FROM links)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_devices,
       count(*) / (a.owned + b.owned - count(*)) AS overlap, coalesce(sum(alerts), 0)::BIGINT AS shared_alerts
FROM users a JOIN users b USING (device_id) LEFT JOIN device_alerts USING (device_id)
WHERE a.customer_id < b.customer_id
GROUP BY a.customer_id, b.customer_id, a.owned, b.owned
