WITH versions AS (
    SELECT *, NULL::BIGINT AS delivery_id, NULL::TIMESTAMP AS valid_from FROM customers
    UNION
    SELECT customer_id, name, email, join_date, risk_score, delivery_id, received_at FROM customer_feed
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL AND length(name) <= 100 AND length(email) <= 100
)
SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY delivery_id NULLS FIRST) AS valid_to
FROM versions
