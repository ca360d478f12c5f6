WITH pool AS (
    SELECT *, row_number() OVER (ORDER BY md5('42:account order:' || account_id)) - 1 AS place FROM accounts
),
owned AS (
    SELECT customer_id, list(device_id ORDER BY md5('42:device order:' || device_id)) AS choices
    FROM customer_devices GROUP BY ALL
)
SELECT draw, account_id, customer_id,
       choices[('0x' || left(md5(concat_ws(':', '42:device', draw)), 15))::BIGINT % len(choices) + 1]
           AS device_id
FROM (SELECT place + 1 AS draw FROM pool)
JOIN pool ON place = ('0x' || left(md5(concat_ws(':', '42:account', draw)), 15))::BIGINT
                     % (SELECT count(*) FROM accounts)
LEFT JOIN owned USING (customer_id)
