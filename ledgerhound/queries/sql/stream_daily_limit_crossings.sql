WITH counted AS (
    SELECT * FROM transaction_feed
    WHERE transaction_id IS NOT NULL AND amount IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivery_id) = 1
),
totals AS (
    SELECT customer_id, timestamp::DATE AS date, transaction_id, count(*) OVER so_far AS running_count,
           (sum(amount) OVER so_far)::DECIMAL(22,2) AS running_amount
    FROM counted WHERE customer_id IS NOT NULL AND amount > 0
    WINDOW so_far AS (PARTITION BY customer_id, timestamp::DATE ORDER BY delivery_id)
)
SELECT * FROM totals WHERE running_amount > 8000
QUALIFY row_number() OVER (PARTITION BY customer_id, date ORDER BY running_count) = 1
