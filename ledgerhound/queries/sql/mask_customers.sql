SELECT customer_id,
       if(masked, 'AutoName_' || upper(left(md5('42:masked name:' || customer_id), 24)), name) AS name,
       if(masked, upper(left(md5('42:masked email:' || customer_id), 24)) || '@example.uk', email) AS email,
       join_date, risk_score, masked
FROM (SELECT *, lower(left(name, 8)) = 'customer' AND length(name) > 8 AS masked FROM customers)
