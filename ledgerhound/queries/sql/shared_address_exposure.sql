SELECT lower(trim(ip_address, ' ')) AS ip_address,
       count(DISTINCT device_id) AS device_count, count(DISTINCT l.customer_id) AS customer_count,
       count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT alert_id) AS alert_count
FROM devices
LEFT JOIN customer_devices l USING (device_id)
LEFT JOIN bank_transactions USING (device_id)
LEFT JOIN fraud_alerts USING (transaction_id)
WHERE lower(trim(ip_address, ' ')) NOT IN ('', 'unknown')
GROUP BY 1 HAVING customer_count >= 2
