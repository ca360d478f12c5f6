SELECT transaction_id, lag(transaction_id) OVER alike AS previous_transaction_id,
       account_id, merchant, amount, timestamp
FROM bank_transactions WHERE account_id IS NOT NULL AND merchant IS NOT NULL AND amount > 0
WINDOW alike AS (PARTITION BY account_id, merchant, amount ORDER BY timestamp, transaction_id)
QUALIFY lag(timestamp) OVER alike >= timestamp - INTERVAL 120 SECONDS
