SELECT CASE WHEN risk_score < 50 THEN 'Low Risk'
            WHEN risk_score BETWEEN 50 AND 75 THEN 'Medium Risk' ELSE 'High Risk' END AS risk_level,
       count(*) AS customer_count
FROM customers GROUP BY ALL
