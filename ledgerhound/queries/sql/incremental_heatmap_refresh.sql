WITH latest AS (
    SELECT * FROM transaction_feed WHERE transaction_id IS NOT NULL AND amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id DESC) = 1
),
flagged (merchant, location, at_first, at_last) AS (
    SELECT merchant, location, true, transaction_id NOT IN (SELECT transaction_id FROM latest)
    FROM bank_transactions WHERE is_flagged
    UNION ALL
    SELECT merchant, location, false, true FROM latest WHERE amount > 4000
)
SELECT merchant, location,
       count(*) FILTER (at_first) AS flagged_before, count(*) FILTER (at_last) AS flagged_count
FROM flagged GROUP BY ALL
