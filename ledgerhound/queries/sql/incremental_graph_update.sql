WITH added AS (
    SELECT * FROM transaction_feed
    SEMI JOIN devices USING (device_id)
    ANTI JOIN bank_transactions USING (transaction_id)
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
),
reached (device_id, is_alert, is_old) AS (
    SELECT device_id, false, true FROM bank_transactions
    UNION ALL SELECT device_id, true, true FROM bank_transactions JOIN fraud_alerts USING (transaction_id)
    UNION ALL SELECT device_id, false, false FROM added
    UNION ALL SELECT device_id, true, false FROM added WHERE amount > 4000
)
SELECT device_id,
       count(*) FILTER (is_old AND NOT is_alert) AS transactions_before,
       count(*) FILTER (NOT is_alert) AS transactions_after,
       count(*) FILTER (is_old AND is_alert) AS alerts_before,
       count(*) FILTER (is_alert) AS alerts_after
FROM devices LEFT JOIN reached USING (device_id) GROUP BY ALL
