WITH counted AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
)
SELECT c.customer_id, name, count(*) AS high_count, count(*) FILTER (amount > 8000) AS critical_count,
       count(*) FILTER (t.customer_id IS DISTINCT FROM c.customer_id) AS paid_by_others,
       max(timestamp) AS latest_at
FROM customers c
JOIN customer_devices USING (customer_id)
JOIN devices USING (device_id)
JOIN counted t USING (device_id)
WHERE amount > 4000 GROUP BY ALL
