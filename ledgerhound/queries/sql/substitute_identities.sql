WITH usable AS (
    SELECT *, row_number() OVER (ORDER BY row_num) AS place
    FROM identity_lookup l
    WHERE name IS NOT NULL AND email IS NOT NULL
      AND lower(rtrim(email, ' ')) NOT IN (SELECT lower(rtrim(email, ' ')) FROM customers)
      AND NOT EXISTS (
          FROM identity_lookup e
          WHERE e.row_num < l.row_num AND lower(rtrim(e.email, ' ')) = lower(rtrim(l.email, ' ')))
),
shuffled AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:identity order:' || customer_id)) AS place FROM customers
),
substituted AS (
    SELECT customer_id, coalesce(u.name, c.name) AS name, coalesce(u.email, c.email) AS email,
           join_date, risk_score, row_num AS lookup_row
    FROM shuffled c LEFT JOIN usable u USING (place)
)
SELECT * FROM substituted
