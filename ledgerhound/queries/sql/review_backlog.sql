WITH spells AS (
    SELECT CASE WHEN amount > 8000 THEN 'Critical' WHEN amount > 6000 THEN 'High' ELSE 'Moderate' END AS severity,
           amount, opening, if(verdict < opening, opening, verdict) AS closing
    FROM bank_transactions
    JOIN (SELECT transaction_id, min(created_at)::DATE AS opening FROM fraud_alerts GROUP BY ALL) USING (transaction_id)
    LEFT JOIN (SELECT transaction_id, min(reviewed_at)::DATE AS verdict
               FROM review_outcomes WHERE is_fraud IS NOT NULL GROUP BY ALL) USING (transaction_id)
    WHERE opening IS NOT NULL
),
grid AS (
    FROM (SELECT unnest(generate_series(min(opening), max(greatest(opening, closing)), INTERVAL 1 DAY))::DATE AS date
          FROM spells),
         (VALUES ('Moderate'), ('High'), ('Critical')) levels (severity)
)
SELECT date, severity, count(*) FILTER (opening = date) AS opened, count(*) FILTER (closing = date) AS closed,
       count(*) FILTER (is_open) AS open_count, coalesce(sum(amount) FILTER (is_open), 0) AS open_amount,
       min(opening) FILTER (is_open) AS oldest_opened
FROM (SELECT *, opening <= date AND coalesce(closing > date, true) AS is_open FROM grid LEFT JOIN spells USING (severity))
GROUP BY date, severity
