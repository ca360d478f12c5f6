SELECT transaction_id, customer_id, min(timestamp) OVER recent AS first_at,
       count(*) OVER recent AS piece_count, (sum(amount) OVER recent)::DECIMAL(22,2) AS piece_amount
FROM bank_transactions WHERE customer_id IS NOT NULL AND amount > 2000 AND amount <= 4000
WINDOW recent AS (PARTITION BY customer_id ORDER BY timestamp RANGE INTERVAL 24 HOURS PRECEDING)
QUALIFY piece_count >= 3
