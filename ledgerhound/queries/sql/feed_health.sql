SELECT received_at::DATE AS date,
       count(DISTINCT delivery_id) AS deliveries,
       count(*) - count(DISTINCT delivery_id) AS extra_copies,
       count(DISTINCT delivery_id) FILTER (
           transaction_id IS NULL OR amount IS NULL OR timestamp IS NULL
           OR length(merchant) > 100 OR length(location) > 100) AS malformed,
       count(DISTINCT delivery_id) FILTER (received_at > timestamp + INTERVAL 24 HOURS) AS late,
       count(DISTINCT delivery_id) FILTER (received_at < timestamp) AS dated_ahead
FROM transaction_feed GROUP BY ALL
