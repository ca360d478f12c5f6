WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY row_num) AS place
    FROM identity_lookup l
    WHERE name IS NOT NULL AND email IS NOT NULL
      AND lower(rtrim(email, ' ')) NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
      AND NOT EXISTS (
          FROM identity_lookup e
          WHERE e.row_num < l.row_num AND lower(rtrim(e.email, ' ')) = lower(rtrim(l.email, ' ')))
),
shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:identity order:' || customer_id)) AS place FROM customers
),
substituted AS (
    SELECT customer_id, coalesce(u.name, c.name) AS name, coalesce(u.email, c.email) AS email,
           join_date, risk_score, row_num AS lookup_row
    FROM shuffled c LEFT JOIN usable u USING (place)
),
payers AS (
    SELECT amount, account_id, customer_id
    FROM (SELECT *, unnest([5000, 7000, 9000])::DECIMAL(12,2) AS amount FROM accounts)
    SEMI JOIN customers USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY amount ORDER BY md5(concat_ws(':', '42:probe account', amount, account_id))) = 1
),
probes AS (
    SELECT regexp_replace(md5(concat_ws(':', '42:probe', (SELECT count(*) FROM bank_transactions), amount)),
                          '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS transaction_id,
           account_id, customer_id, device_id, amount, 'SeverityTestMerchant', 'SeverityCity',
           TIMESTAMP '2026-03-01 00:00:00', true, 'Inserted for severity test'
    FROM payers LEFT JOIN customer_devices USING (customer_id)
    QUALIFY row_number() OVER (
        PARTITION BY amount ORDER BY md5(concat_ws(':', '42:probe device', amount, device_id))) = 1
),
payments AS (FROM bank_transactions UNION ALL FROM probes),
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
SELECT alert_id, transaction_id, transaction_id IN (SELECT transaction_id FROM probes) AS is_probe,
       severity, description, created_at, customer_id, name AS customer_name, email AS customer_email,
       amount, timestamp
FROM alerts JOIN payments USING (transaction_id) JOIN substituted USING (customer_id)
ORDER BY created_at DESC NULLS LAST
