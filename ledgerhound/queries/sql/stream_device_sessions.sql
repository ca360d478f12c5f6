WITH counted AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
),
marked AS (
    SELECT *, lag(timestamp) OVER history > timestamp - INTERVAL 30 MINUTES AS continues
    FROM counted WHERE device_id IS NOT NULL
    WINDOW history AS (PARTITION BY device_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum((continues IS NOT TRUE)::INT) OVER (PARTITION BY device_id ORDER BY timestamp) AS session
    FROM marked
)
SELECT device_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS transaction_count,
       count(DISTINCT customer_id) AS customer_count, count(*) FILTER (amount > 4000) AS high_count,
       sum(amount)::DECIMAL(22,2) AS total_amount
FROM numbered GROUP BY device_id, session
