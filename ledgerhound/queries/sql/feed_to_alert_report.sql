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
),
payments AS (FROM bank_transactions UNION ALL BY NAME FROM appended),
alerts AS (
    SELECT *, false AS is_new FROM fraud_alerts
    UNION ALL
    SELECT regexp_replace(md5('alert:' || transaction_id),
                          '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'),
           transaction_id,
           CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END,
           'Transaction of $' || amount || ' flagged for review', TIMESTAMP '2026-03-01 00:00:00', true
    FROM payments ANTI JOIN fraud_alerts USING (transaction_id)
    WHERE amount > 4000
)
SELECT alert_id, transaction_id, is_new,
       severity, description, created_at, customer_id, name AS customer_name, email AS customer_email,
       amount, timestamp
FROM alerts JOIN payments USING (transaction_id) JOIN customers USING (customer_id)
ORDER BY created_at DESC NULLS LAST
