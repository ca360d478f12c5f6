WITH judged AS (
    SELECT *,
           amount > 4000 AND NOT EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS due
    FROM bank_transactions t
)
SELECT transaction_id, account_id, customer_id, device_id, amount, merchant, location, timestamp,
       if(due, true, is_flagged) AS is_flagged,
       if(due, 'Flagged due to high transaction amount', reason) AS reason
FROM judged
