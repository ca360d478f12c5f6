SELECT transaction_id, customer_id, timestamp, count(*) OVER recent AS window_count,
       (sum(amount) OVER recent)::DECIMAL(22,2) AS window_amount
FROM bank_transactions WHERE customer_id IS NOT NULL
WINDOW recent AS (PARTITION BY customer_id ORDER BY timestamp RANGE INTERVAL 10 MINUTES PRECEDING)
QUALIFY window_count >= 5
