SELECT grouping(month, merchant, location)::INT AS level, month, merchant, location,
       count(*) AS flagged_count, sum(amount)::DECIMAL(22,2) AS total_amount,
       count(DISTINCT customer_id) AS customer_count
FROM (SELECT *, date_trunc('month', timestamp)::DATE AS month FROM bank_transactions WHERE is_flagged)
GROUP BY CUBE (month, merchant, location) HAVING count(*) > 0
