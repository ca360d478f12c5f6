WITH patterns AS (
    SELECT merchant, location, device_type, account_type,
           count(*) AS transaction_count, count(*) FILTER (is_flagged) AS flagged_count,
           (SELECT count(*) FROM bank_transactions) AS all_rows,
           (SELECT count(*) FROM bank_transactions WHERE is_flagged) AS all_flagged
    FROM bank_transactions LEFT JOIN devices USING (device_id) LEFT JOIN accounts USING (account_id)
    GROUP BY CUBE (merchant, location, device_type, account_type)
    HAVING list_count([merchant, location, device_type, account_type])
           = greatest(4 - bit_count(grouping(merchant, location, device_type, account_type)), 1)
)
SELECT * EXCLUDE (all_rows, all_flagged), (flagged_count / transaction_count) / (all_flagged / all_rows) AS lift
FROM patterns
WHERE flagged_count >= 5 AND flagged_count * 1000 >= all_flagged
  AND 2 * flagged_count * all_rows >= 3 * all_flagged * transaction_count
