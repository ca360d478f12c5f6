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
payments AS (
    SELECT *, amount > 4000 AND NOT EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS due
    FROM (SELECT transaction_id, customer_id, device_id, amount, is_flagged FROM bank_transactions
          UNION ALL
          SELECT transaction_id, customer_id, device_id, amount, amount > 4000 FROM judged WHERE outcome = 'accepted') t
),
alerts AS (
    SELECT customer_id, device_id, due, severity FROM payments JOIN fraud_alerts USING (transaction_id)
    UNION ALL
    SELECT customer_id, device_id, due,
           CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS severity
    FROM payments WHERE due
),
paid AS (
    SELECT customer_id, count(*) AS payments, count(*) FILTER (is_flagged OR due) AS flagged FROM payments GROUP BY ALL
),
own AS (
    SELECT customer_id, count(*) AS alerts, count(*) FILTER (due) AS raised,
           max(list_position(['Moderate', 'High', 'Critical'], severity)) AS gravity
    FROM alerts GROUP BY ALL
),
reached AS (
    SELECT link.customer_id, count(*) AS paths, count(*) FILTER (due) AS raised_paths
    FROM customer_devices link JOIN devices USING (device_id) JOIN alerts USING (device_id) GROUP BY ALL
)
SELECT customer_id, coalesce(paid.payments, 0) AS transaction_count, coalesce(flagged, 0) AS flagged_count,
       coalesce(own.alerts, 0) AS alert_count, coalesce(raised, 0) AS new_alerts,
       ['Moderate', 'High', 'Critical'][gravity] AS worst_severity,
       coalesce(paths, 0) AS path_count, coalesce(raised_paths, 0) AS new_paths
FROM customers LEFT JOIN paid USING (customer_id) LEFT JOIN own USING (customer_id) LEFT JOIN reached USING (customer_id)
