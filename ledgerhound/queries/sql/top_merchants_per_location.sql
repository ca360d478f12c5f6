WITH pairs AS (
    SELECT location, merchant, (sum(amount) FILTER (is_flagged))::DECIMAL(22,2) AS flagged_amount,
           count(*) FILTER (is_flagged) AS flagged_count, flagged_count / count(*) AS flagged_share
    FROM bank_transactions WHERE merchant IS NOT NULL AND location IS NOT NULL
    GROUP BY location, merchant HAVING flagged_count > 0
)
SELECT location,
       (row_number() OVER (PARTITION BY location ORDER BY flagged_amount DESC, merchant))::INT AS position,
       merchant, flagged_amount, flagged_count, flagged_share
FROM pairs QUALIFY position <= 3
