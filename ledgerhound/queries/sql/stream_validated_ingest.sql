WITH appended AS (
    SELECT * FROM transaction_feed f
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
      AND coalesce(length(merchant), 0) <= 100 AND coalesce(length(location), 0) <= 100
      AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
      AND (device_id IS NULL OR device_id IN (SELECT device_id FROM devices))
      AND (customer_id IS NULL OR device_id IS NULL OR EXISTS (
          FROM customer_devices l WHERE l.customer_id = f.customer_id AND l.device_id = f.device_id))
      AND transaction_id NOT IN (SELECT transaction_id FROM bank_transactions)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
)
SELECT * EXCLUDE (delivery_id, received_at), amount > 4000 AS is_flagged,
       if(amount > 4000, 'High amount', NULL) AS reason, delivery_id
FROM appended
