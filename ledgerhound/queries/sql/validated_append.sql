WITH checked AS (
    SELECT *, lower(rtrim(email, ' ')) AS email_key, CASE
        WHEN customer_id IS NULL OR name IS NULL OR email IS NULL OR join_date IS NULL THEN 'missing_value'
        WHEN length(name) > 100 OR length(email) > 100 THEN 'too_long'
    END AS fault
    FROM (SELECT DISTINCT * FROM customer_feed)
),
keyed AS (
    SELECT * REPLACE (coalesce(fault, CASE
        WHEN customer_id IN (SELECT customer_id FROM customers)
          OR row_number() OVER (PARTITION BY customer_id, fault ORDER BY delivery_id) > 1 THEN 'duplicate_key'
    END) AS fault)
    FROM checked
)
SELECT delivery_id, customer_id, email, coalesce(fault, CASE
    WHEN email_key IN (SELECT lower(rtrim(email, ' ')) FROM customers)
      OR row_number() OVER (PARTITION BY email_key, fault ORDER BY delivery_id) > 1 THEN 'duplicate_email'
    ELSE 'accepted'
END) AS outcome
FROM keyed
