WITH RECURSIVE plain AS (
    SELECT customer_id, join_date, lower(trim(name, ' ')) AS name, lower(trim(email, ' ')) AS address,
           if(contains(address, '@'),
              split_part(split_part(address, '@', 1), '+', 1) || address[strpos(address, '@'):],
              address) AS mailbox
    FROM customers
),
on_devices AS (FROM plain JOIN customer_devices USING (customer_id)),
matches (customer_id, other) AS (
    SELECT a.customer_id, b.customer_id FROM plain a JOIN plain b USING (mailbox) WHERE mailbox <> ''
    UNION
    SELECT a.customer_id, b.customer_id
    FROM on_devices a JOIN on_devices b USING (name, device_id) WHERE name <> ''
),
reached (customer_id, origin, joined) AS (
    SELECT customer_id, customer_id, join_date FROM plain
    UNION
    SELECT other, origin, joined FROM reached JOIN matches USING (customer_id)
)
SELECT customer_id, first(origin ORDER BY joined, origin) AS person_id, count(*) AS record_count
FROM reached GROUP BY ALL
