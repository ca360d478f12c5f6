WITH verdicts AS (
    SELECT transaction_id, arg_max(is_fraud, review_id) AS is_fraud
    FROM review_outcomes WHERE is_fraud IS NOT NULL GROUP BY ALL
),
judged AS (FROM bank_transactions LEFT JOIN verdicts USING (transaction_id)),
counts AS (
    SELECT threshold::INT AS threshold,
           (SELECT count(*) FROM judged WHERE amount > threshold) AS alert_count,
           (SELECT count(*) FROM judged WHERE amount > threshold AND is_fraud) AS caught,
           (SELECT count(*) FROM judged WHERE amount > threshold AND NOT is_fraud) AS false_alarms,
           (SELECT count(*) FROM judged WHERE amount <= threshold AND is_fraud) AS missed
    FROM generate_series(1000, 10000, 500) steps (threshold)
)
SELECT *, caught / nullif(caught + false_alarms, 0) AS precision, caught / nullif(caught + missed, 0) AS recall
FROM counts
