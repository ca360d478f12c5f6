SELECT transaction_id, customer_id, device_id, amount,
       rank() OVER (PARTITION BY customer_id ORDER BY timestamp) - 1 AS earlier_transactions,
       EXISTS (FROM customer_devices l WHERE l.customer_id = t.customer_id AND l.device_id = t.device_id)
           AS is_linked
FROM bank_transactions t WHERE customer_id IS NOT NULL
QUALIFY amount > 4000 AND device_id IS NOT NULL AND earlier_transactions > 0
    AND rank() OVER (PARTITION BY customer_id, device_id ORDER BY timestamp) = 1
