WITH RECURSIVE links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
device_alerts AS (
    SELECT device_id, count(*) AS alerts
    FROM bank_transactions JOIN fraud_alerts USING (transaction_id) GROUP BY ALL
),
neighbours AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM links a JOIN links b USING (device_id) WHERE a.customer_id <> b.customer_id
),
reached (customer_id, origin) AS (
    SELECT customer_id, customer_id FROM neighbours
    UNION
    SELECT other, origin FROM reached JOIN neighbours USING (customer_id)
),
members AS (SELECT customer_id, min(origin) AS ring_id FROM reached GROUP BY ALL),
holdings AS (
    SELECT ring_id, count(*) AS ring_devices, coalesce(sum(alerts), 0)::BIGINT AS ring_alerts
    FROM (SELECT DISTINCT ring_id, device_id FROM members JOIN links USING (customer_id))
    LEFT JOIN device_alerts USING (device_id) GROUP BY ALL
)
SELECT customer_id, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_customers, ring_devices, ring_alerts
FROM members JOIN holdings USING (ring_id)
