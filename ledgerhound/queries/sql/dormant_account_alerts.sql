SELECT t.transaction_id, t.account_id, t.amount, t.timestamp, earlier.timestamp AS last_used_at
FROM bank_transactions t
ASOF JOIN bank_transactions earlier ON earlier.account_id = t.account_id AND earlier.timestamp < t.timestamp
WHERE t.amount > 4000 AND earlier.timestamp <= t.timestamp - INTERVAL 60 DAYS
