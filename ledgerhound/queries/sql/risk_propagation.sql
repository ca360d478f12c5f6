WITH RECURSIVE links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
base AS (
    SELECT customer_id,
           count(*) FILTER (transaction_id IN (SELECT transaction_id FROM fraud_alerts)) / count(*) AS base_score
    FROM customers LEFT JOIN bank_transactions USING (customer_id) GROUP BY customer_id
),
scores (step, customer_id, score) AS (
    SELECT 0, customer_id, base_score FROM base
    UNION ALL
    SELECT step + 1, customer_id, 0.15 * base_score + 0.85 * avg(value)
    FROM (
        SELECT step, customer_id, avg(score) OVER (PARTITION BY device_id) AS value
        FROM scores JOIN links USING (customer_id) WHERE step < 10
    ) JOIN base USING (customer_id)
    GROUP BY step, customer_id, base_score
)
SELECT customer_id, base_score, coalesce(score, base_score) AS score
FROM base LEFT JOIN (FROM scores WHERE step = 10) USING (customer_id)
