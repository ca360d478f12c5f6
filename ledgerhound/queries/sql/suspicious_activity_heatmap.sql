SELECT merchant, location, count(*) AS flagged_count FROM bank_transactions WHERE is_flagged GROUP BY ALL
