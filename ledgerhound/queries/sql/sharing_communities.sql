WITH RECURSIVE links AS (
    SELECT * FROM customer_devices SEMI JOIN customers USING (customer_id) SEMI JOIN devices USING (device_id)
),
shared AS (FROM links QUALIFY count(*) OVER (PARTITION BY device_id) > 1),
chosen (step, customer_id, label) AS (
    SELECT DISTINCT 0, customer_id, customer_id FROM shared
    UNION ALL
    SELECT step + 1, customer_id, label
    FROM (
        SELECT step, device_id, label FROM chosen JOIN shared USING (customer_id)
        WHERE step < 5 GROUP BY step, device_id, label
        QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, label) = 1
    ) JOIN shared USING (device_id)
    GROUP BY step, customer_id, label
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, label) = 1
)
SELECT customer_id, label AS community_id, count(*) OVER (PARTITION BY label) AS community_size
FROM chosen WHERE step = 5
