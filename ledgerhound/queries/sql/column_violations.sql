WITH profiles AS (
    SELECT 'customer_feed' AS table_name, customer_id AS key,
           customer_id IS NULL AS customer_id_not_null, name IS NULL AS name_not_null,
           email IS NULL AS email_not_null, join_date IS NULL AS join_date_not_null,
           length(name) > 100 AS name_max_length, length(email) > 100 AS email_max_length
    FROM customer_feed
),
payments AS (
    SELECT 'transaction_feed' AS table_name, transaction_id AS key,
           transaction_id IS NULL AS transaction_id_not_null, amount IS NULL AS amount_not_null,
           timestamp IS NULL AS timestamp_not_null,
           length(merchant) > 100 AS merchant_max_length, length(location) > 100 AS location_max_length
    FROM transaction_feed
),
checks AS (
    UNPIVOT (FROM profiles UNION ALL BY NAME FROM payments)
    ON COLUMNS(* EXCLUDE (table_name, key)) INTO NAME constraint_name VALUE failed
)
SELECT table_name, constraint_name, key, count(*) AS row_count FROM checks WHERE failed GROUP BY ALL
