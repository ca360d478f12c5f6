WITH payers AS (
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
)
SELECT * FROM bank_transactions UNION ALL SELECT * FROM probes
