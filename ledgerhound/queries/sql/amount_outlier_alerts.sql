SELECT transaction_id, customer_id, amount, count(*) OVER history AS history_count,
       avg(amount) OVER history AS history_mean,
       (amount - history_mean) / nullif(stddev_samp(amount) OVER history, 0) AS z_score
FROM bank_transactions WHERE customer_id IS NOT NULL AND amount > 0
WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp RANGE UNBOUNDED PRECEDING EXCLUDE GROUP)
QUALIFY history_count >= 10 AND min(amount) OVER history < max(amount) OVER history AND z_score > 3
