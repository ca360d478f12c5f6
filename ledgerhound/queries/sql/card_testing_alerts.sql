SELECT t.transaction_id, t.customer_id, t.amount, t.timestamp, count(*) AS trial_count
FROM bank_transactions t
JOIN bank_transactions trial ON trial.customer_id = t.customer_id
 AND trial.timestamp BETWEEN t.timestamp - INTERVAL 1 HOUR AND t.timestamp
WHERE t.amount > 1000 AND trial.amount BETWEEN 0 AND 10
GROUP BY ALL HAVING trial_count >= 3
