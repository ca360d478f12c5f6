WITH counted AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
)
SELECT date_trunc('hour', timestamp) AS hour_start, merchant, location,
       count(*) AS flagged_count, sum(amount)::DECIMAL(22,2) AS flagged_amount
FROM counted WHERE amount > 4000 GROUP BY ALL
