WITH counted AS (
    SELECT transaction_id, amount, is_flagged, count(alert_id) AS alert_count
    FROM bank_transactions LEFT JOIN fraud_alerts USING (transaction_id) GROUP BY ALL
)
SELECT *, CASE
    WHEN amount > 4000 AND is_flagged IS NOT TRUE AND alert_count = 0 THEN 'missed'
    WHEN alert_count > 0 AND is_flagged IS NOT TRUE THEN 'alerted_not_flagged'
    WHEN is_flagged AND alert_count = 0 THEN 'flagged_not_alerted'
    WHEN alert_count > 0 AND amount <= 4000 THEN 'alerted_not_high'
    WHEN alert_count >= 2 THEN 'several_alerts'
END AS finding
FROM counted WHERE finding IS NOT NULL
