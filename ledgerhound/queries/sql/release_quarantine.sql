WITH judged_faults AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL OR amount IS NULL OR timestamp IS NULL THEN 'missing_value'
        WHEN length(merchant) > 100 OR length(location) > 100 THEN 'too_long'
        WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM accounts) THEN 'unknown_account'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
        WHEN device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM devices) THEN 'unknown_device'
        WHEN customer_id IS NOT NULL AND device_id IS NOT NULL AND NOT EXISTS (
            FROM customer_devices l WHERE l.customer_id = f.customer_id AND l.device_id = f.device_id)
            THEN 'unlinked_device'
        WHEN transaction_id IN (SELECT transaction_id FROM bank_transactions) THEN 'duplicate_key'
    END AS fault
    FROM (SELECT DISTINCT * FROM transaction_feed) f
),
judged AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(row_number() OVER (PARTITION BY transaction_id, fault ORDER BY delivery_id) = 1,
                              'accepted', 'duplicate_key')) AS outcome
    FROM judged_faults
),
all_accounts AS (
    SELECT account_id FROM accounts
    UNION
    SELECT account_id FROM account_feed
    WHERE account_id IS NOT NULL AND length(account_type) <= 20
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))
),
all_devices AS (
    SELECT device_id FROM devices
    UNION
    SELECT device_id FROM device_feed
    WHERE device_id IS NOT NULL AND coalesce(length(device_type), 0) <= 50 AND coalesce(length(ip_address), 0) <= 45
),
all_links AS (
    SELECT customer_id, device_id FROM customer_devices
    UNION
    SELECT customer_id, device_id FROM link_feed JOIN customers USING (customer_id) JOIN all_devices USING (device_id)
),
all_stored AS (
    SELECT transaction_id FROM bank_transactions UNION SELECT transaction_id FROM judged WHERE outcome = 'accepted'
),
again_faults AS (
    SELECT *, CASE
        WHEN transaction_id IS NULL OR amount IS NULL OR timestamp IS NULL THEN 'missing_value'
        WHEN length(merchant) > 100 OR length(location) > 100 THEN 'too_long'
        WHEN account_id IS NOT NULL AND account_id NOT IN (SELECT account_id FROM all_accounts) THEN 'unknown_account'
        WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unknown_customer'
        WHEN device_id IS NOT NULL AND device_id NOT IN (SELECT device_id FROM all_devices) THEN 'unknown_device'
        WHEN customer_id IS NOT NULL AND device_id IS NOT NULL AND NOT EXISTS (
            FROM all_links l WHERE l.customer_id = f.customer_id AND l.device_id = f.device_id)
            THEN 'unlinked_device'
        WHEN transaction_id IN (SELECT transaction_id FROM all_stored) THEN 'duplicate_key'
    END AS fault
    FROM (SELECT * EXCLUDE (outcome), outcome AS first_outcome FROM judged WHERE outcome <> 'accepted') f
),
again AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if(row_number() OVER (PARTITION BY transaction_id, fault ORDER BY delivery_id) = 1,
                              'accepted', 'duplicate_key')) AS outcome
    FROM again_faults
)
SELECT delivery_id, transaction_id, amount, first_outcome, outcome,
       if(outcome = 'accepted', amount > 4000, NULL) AS is_flagged
FROM again
