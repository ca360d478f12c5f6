WITH payments AS (
    SELECT *, EXISTS (FROM fraud_alerts a WHERE a.transaction_id = t.transaction_id) AS alerted
    FROM bank_transactions t
)
SELECT CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level,
       year(join_date)::INT AS join_year,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (alerted) AS alerted_customers,
       count(transaction_id) AS transaction_count,
       count(*) FILTER (alerted) AS alerted_transactions,
       avg(alerted::INT) AS alert_rate
FROM customers LEFT JOIN payments USING (customer_id) GROUP BY ALL
