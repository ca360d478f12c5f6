WITH scored AS (
    SELECT t.delivery_id, t.customer_id, t.timestamp,
           if(p.delivery_id IS NULL, c.risk_score, p.risk_score) AS risk_score,
           CASE WHEN p.delivery_id IS NOT NULL THEN 'feed'
                WHEN c.customer_id IS NOT NULL THEN 'stored' ELSE 'unknown' END AS origin
    FROM transaction_feed t
    LEFT JOIN customer_feed p ON p.customer_id = t.customer_id AND p.received_at <= t.timestamp
    LEFT JOIN customers c ON c.customer_id = t.customer_id
    WHERE t.customer_id IS NOT NULL AND t.timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY t.delivery_id ORDER BY p.received_at DESC, p.delivery_id DESC) = 1
)
SELECT *,
       CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level
FROM scored
