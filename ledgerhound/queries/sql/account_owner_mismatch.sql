WITH totals AS (
    SELECT t.customer_id, account_id, a.customer_id AS owner_id, count(*) AS transaction_count,
           count(*) FILTER (is_flagged) AS flagged_count, sum(amount)::DECIMAL(22,2) AS total_amount
    FROM bank_transactions t JOIN accounts a USING (account_id)
    WHERE t.customer_id <> a.customer_id GROUP BY ALL
)
SELECT *, EXISTS (
    FROM customer_devices payer JOIN customer_devices holder USING (device_id)
    WHERE payer.customer_id = totals.customer_id AND holder.customer_id = owner_id
) AS share_device
FROM totals
