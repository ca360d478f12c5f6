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
),
owners AS (
    SELECT customer_id, row_number() OVER (ORDER BY md5('42:owner order:' || customer_id)) - 1 AS place
    FROM everyone
),
new_links AS (
    SELECT device_id, customer_id
    FROM (FROM devices ANTI JOIN customer_devices USING (device_id))
    JOIN owners ON place = ('0x' || left(md5(concat_ws(':', '42:owner', device_id)), 15))::BIGINT
                           % (SELECT greatest(count(*), 1) FROM owners)
)
SELECT customer_id, is_new, masked,
       if(masked, 'AutoName_' || upper(left(md5('42:masked name:' || customer_id), 24)), name) AS name,
       if(masked, upper(left(md5('42:masked email:' || customer_id), 24)) || '@example.uk', email) AS email,
       join_date, risk_score,
       (SELECT greatest(count(*), 1) FROM accounts a WHERE a.customer_id = c.customer_id) AS account_count,
       (SELECT count(*) FROM new_links l WHERE l.customer_id = c.customer_id) AS devices_added
FROM (SELECT *, lower(left(name, 8)) = 'customer' AND length(name) > 8 AS masked FROM everyone) c
