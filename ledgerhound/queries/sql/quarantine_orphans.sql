WITH bad_accounts AS (
    SELECT account_id FROM accounts ANTI JOIN customers USING (customer_id) WHERE customer_id IS NOT NULL
),
bad_links AS (
    FROM customer_devices
    WHERE customer_id NOT IN (SELECT customer_id FROM customers) OR device_id NOT IN (SELECT device_id FROM devices)
),
payments AS (
    SELECT transaction_id, CASE
        WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts)
          OR customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
          OR device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices)
          OR customer_id IS NOT NULL AND device_id IS NOT NULL AND NOT EXISTS (
              FROM customer_devices l WHERE l.customer_id = t.customer_id AND l.device_id = t.device_id)
            THEN 'unknown_parent'
        WHEN account_id IN (FROM bad_accounts)
          OR EXISTS (FROM bad_links l WHERE l.customer_id = t.customer_id AND l.device_id = t.device_id)
            THEN 'removed_parent'
    END AS fault
    FROM bank_transactions t
)
SELECT 'accounts' AS table_name, account_id AS key, 'unknown_parent' AS reason FROM bad_accounts
UNION ALL
SELECT 'customer_devices', customer_id || '|' || device_id, 'unknown_parent' FROM bad_links
UNION ALL
SELECT 'bank_transactions', transaction_id, fault FROM payments WHERE fault IS NOT NULL
UNION ALL
SELECT 'fraud_alerts', alert_id, if(p.transaction_id IS NULL, 'unknown_parent', 'removed_parent')
FROM fraud_alerts a LEFT JOIN payments p ON a.transaction_id = p.transaction_id
WHERE a.transaction_id IS NOT NULL AND (p.transaction_id IS NULL OR fault IS NOT NULL)
