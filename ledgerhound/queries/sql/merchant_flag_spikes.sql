WITH days AS (
    SELECT merchant, timestamp::DATE AS date, count(*) AS flagged_count,
           count(DISTINCT customer_id) AS customer_count
    FROM bank_transactions WHERE is_flagged AND merchant IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT coalesce(sum(e.flagged_count), 0) / 28 FROM days e
        WHERE e.merchant = d.merchant AND e.date BETWEEN d.date - 28 AND d.date - 1
    ) AS baseline
    FROM days d
)
SELECT * FROM compared WHERE flagged_count >= 3 AND flagged_count > 4 * baseline
