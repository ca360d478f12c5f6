WITH counted AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
),
changes AS (
    SELECT DISTINCT delivery_id AS change_delivery_id, customer_id, received_at AS changed_at
    FROM customer_feed f JOIN customers c USING (customer_id)
    WHERE lower(rtrim(f.email, ' ')) <> lower(rtrim(c.email, ' '))
)
SELECT transaction_id, change_delivery_id, customer_id, changed_at, timestamp, amount
FROM counted JOIN changes USING (customer_id)
WHERE amount > 4000 AND timestamp BETWEEN changed_at AND changed_at + INTERVAL 24 HOURS
