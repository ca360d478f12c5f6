WITH dated AS (
    FROM fraud_alerts JOIN bank_transactions USING (transaction_id)
    WHERE created_at IS NOT NULL AND customer_id IS NOT NULL
),
openings AS (
    SELECT DISTINCT customer_id, created_at AS opened_at FROM dated a
    WHERE NOT EXISTS (
        FROM dated b WHERE b.customer_id = a.customer_id
        AND b.created_at < a.created_at AND b.created_at >= a.created_at - INTERVAL 72 HOURS)
),
in_cases AS (
    SELECT a.*, opened_at, row_number() OVER (PARTITION BY transaction_id, opened_at) = 1 AS counts
    FROM dated a ASOF JOIN openings o ON a.customer_id = o.customer_id AND created_at >= opened_at
)
SELECT customer_id, opened_at, max(created_at) AS last_alert_at, count(*) AS alert_count,
       count(*) FILTER (severity = 'Critical') AS critical_count,
       count(DISTINCT transaction_id) AS transaction_count,
       (sum(amount) FILTER (counts))::DECIMAL(22,2) AS total_amount
FROM in_cases GROUP BY ALL
