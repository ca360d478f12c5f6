WITH payments AS (
    SELECT *, amount > 4000 AND NOT EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS due
    FROM bank_transactions t
),
hits AS (
    (SELECT transaction_id, 'Moderate' AS severity, 'Location mismatch' AS description
     FROM payments WHERE customer_id IS NOT NULL AND trim(location, ' ') <> ''
     WINDOW history AS (PARTITION BY customer_id ORDER BY timestamp, transaction_id)
     QUALIFY lag(timestamp) OVER history >= timestamp - INTERVAL 60 MINUTES
         AND lower(trim(location, ' ')) <> lower(trim(lag(location) OVER history, ' ')))
    UNION ALL
    (SELECT transaction_id, 'Critical', 'High amount + flagged location'
     FROM (SELECT *, if(is_flagged OR due, 1, 0) AS flag FROM payments WHERE location IS NOT NULL)
     WINDOW here AS (PARTITION BY location)
     QUALIFY amount > 4000 AND count(*) OVER here >= 20 AND sum(flag) OVER here > 0
         AND 2 * sum(flag) OVER here * count(*) OVER () >= 3 * sum(flag) OVER () * count(*) OVER here)
),
raised AS (
    SELECT 'alert:' || transaction_id AS name, transaction_id,
           CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS severity,
           'Transaction of $' || amount || ' flagged for review' AS description
    FROM payments WHERE due
    UNION ALL
    SELECT 'rule:' || transaction_id || ':' || description, transaction_id, severity, description
    FROM hits ANTI JOIN fraud_alerts USING (transaction_id, description)
)
SELECT regexp_replace(md5(name), '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS alert_id,
       transaction_id, severity, description, TIMESTAMP '2026-03-01 00:00:00' AS created_at
FROM raised
