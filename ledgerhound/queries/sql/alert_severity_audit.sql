SELECT alert_id, transaction_id, amount,
       try_cast(regexp_extract(description, '^Transaction of \$([0-9]{1,10}\.[0-9]{2}) flagged for review$', 1)
                AS DECIMAL(12,2)) AS described_amount,
       severity,
       CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END
           AS expected_severity
FROM fraud_alerts JOIN bank_transactions USING (transaction_id)
WHERE severity IS DISTINCT FROM expected_severity OR described_amount <> amount
