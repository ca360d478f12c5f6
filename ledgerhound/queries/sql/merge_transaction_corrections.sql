WITH latest AS (
    SELECT * EXCLUDE (delivery_id, received_at) FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
      AND coalesce(length(merchant), 0) <= 100 AND coalesce(length(location), 0) <= 100
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) = 1
),
changed AS (FROM latest EXCEPT SELECT * EXCLUDE (is_flagged, reason) FROM bank_transactions)
SELECT *, 'unchanged' AS action FROM bank_transactions ANTI JOIN changed USING (transaction_id)
UNION ALL
SELECT c.*, is_flagged, reason, 'updated' FROM changed c JOIN bank_transactions USING (transaction_id)
UNION ALL
SELECT *, amount > 4000, if(amount > 4000, 'High amount', NULL), 'inserted'
FROM changed ANTI JOIN bank_transactions USING (transaction_id)
