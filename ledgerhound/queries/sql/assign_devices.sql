WITH owners AS (
    SELECT customer_id, row_number() OVER (ORDER BY md5('42:owner order:' || customer_id)) - 1 AS place
    FROM customers
),
new_links AS (
    SELECT device_id, customer_id
    FROM (FROM devices ANTI JOIN customer_devices USING (device_id))
    JOIN owners ON place = ('0x' || left(md5(concat_ws(':', '42:owner', device_id)), 15))::BIGINT
                           % (SELECT greatest(count(*), 1) FROM owners)
)
SELECT * FROM new_links
