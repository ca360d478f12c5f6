WITH RECURSIVE links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
neighbours AS (
    SELECT DISTINCT a.customer_id, b.customer_id AS other
    FROM links a JOIN links b USING (device_id) WHERE a.customer_id <> b.customer_id
),
reached (customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id
    FROM bank_transactions JOIN fraud_alerts USING (transaction_id)
    WHERE severity = 'Critical' AND customer_id IS NOT NULL
    UNION ALL
    SELECT other, hops + 1, min(nearest_source) FROM reached JOIN neighbours USING (customer_id)
    WHERE other NOT IN (SELECT customer_id FROM recurring.reached) GROUP BY ALL
)
SELECT customer_id, hops, nearest_source FROM customers LEFT JOIN reached USING (customer_id)
