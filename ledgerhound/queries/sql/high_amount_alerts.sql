SELECT regexp_replace(md5('alert:' || transaction_id),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS alert_id,
       transaction_id,
       CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS severity,
       'Transaction of $' || amount || ' flagged for review' AS description,
       TIMESTAMP '2026-03-01 00:00:00' AS created_at
FROM bank_transactions ANTI JOIN fraud_alerts USING (transaction_id)
WHERE amount > 4000
