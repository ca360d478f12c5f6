SELECT transaction_id, amount,
       CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS severity
FROM bank_transactions
