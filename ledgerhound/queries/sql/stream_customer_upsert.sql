WITH versions AS (
    SELECT *, NULL::BIGINT AS last_delivery_id FROM customers
    UNION ALL
    SELECT customer_id, name, email, join_date, risk_score, delivery_id FROM customer_feed
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL AND length(name) <= 100 AND length(email) <= 100
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_delivery_id DESC NULLS LAST) = 1
