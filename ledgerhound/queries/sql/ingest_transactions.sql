WITH checked AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL OR amount IS NULL OR timestamp IS NULL THEN 'missing_value'
        WHEN length(merchant) > 100 OR length(location) > 100 THEN 'too_long'
        WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
            THEN 'unknown_account'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
            THEN 'unknown_customer'
        WHEN device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device'
        WHEN customer_id IS NOT NULL AND device_id IS NOT NULL AND NOT EXISTS (
            FROM customer_devices l WHERE l.customer_id = f.customer_id AND l.device_id = f.device_id)
            THEN 'unlinked_device'
        WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'duplicate_key'
    END AS fault
    FROM (SELECT DISTINCT * FROM transaction_feed) f
),
judged AS (
    SELECT *, coalesce(fault, if(row_number() OVER (PARTITION BY transaction_id, fault ORDER BY delivery_id) = 1,
                                 'accepted', 'duplicate_key')) AS outcome
    FROM checked
)
SELECT delivery_id, transaction_id, amount, outcome,
       if(outcome = 'accepted', amount > 4000, NULL) AS is_flagged,
       if(outcome = 'accepted' AND amount > 4000, 'High amount', NULL) AS reason
FROM judged
