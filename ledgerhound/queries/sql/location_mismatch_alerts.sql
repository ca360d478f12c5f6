SELECT transaction_id, customer_id, location, timestamp,
       lag(transaction_id) OVER history AS previous_transaction_id,
       lag(location) OVER history AS previous_location,
       lag(timestamp) OVER history AS previous_timestamp
FROM bank_transactions WHERE customer_id IS NOT NULL AND trim(location, ' ') <> ''
WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
QUALIFY previous_timestamp >= timestamp - INTERVAL 60 MINUTES
    AND lower(trim(location, ' ')) <> lower(trim(previous_location, ' '))
