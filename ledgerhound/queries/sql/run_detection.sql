WITH judged AS (
    SELECT *, (SELECT count(*) FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS alerts,
           amount > 4000 AND NOT EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS due
    FROM bank_transactions t
)
SELECT transaction_id,
       if(due, true, is_flagged) AS is_flagged,
       if(due, 'Flagged due to high transaction amount', reason) AS reason,
       alerts + due::INT AS alert_count,
       if(due, CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END, NULL)
           AS new_severity,
       if(due, 'Transaction of $' || amount || ' flagged for review', NULL) AS new_description,
       if(due, TIMESTAMP '2026-03-01 00:00:00', NULL) AS new_created_at
FROM judged
