WITH first_per_id AS (
    SELECT * FROM customer_feed
    WHERE customer_id IS NOT NULL AND join_date IS NOT NULL AND length(name) <= 100 AND length(email) <= 100
      AND customer_id NOT IN (SELECT customer_id FROM customers)
      AND lower(rtrim(email, ' ')) NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY delivery_id) = 1
),
everyone AS (
    SELECT *, false AS is_new FROM customers
    UNION ALL
    SELECT customer_id, name, email, join_date, risk_score, true FROM first_per_id
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(email, ' ')) ORDER BY delivery_id) = 1
)
SELECT * FROM everyone
