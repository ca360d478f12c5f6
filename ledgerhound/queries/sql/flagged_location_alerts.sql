WITH rated AS (
    SELECT *, count(*) OVER place AS here, sum((is_flagged IS TRUE)::INT) OVER place AS flagged_here,
           count(*) OVER () AS anywhere, sum((is_flagged IS TRUE)::INT) OVER () AS flagged_anywhere
    FROM bank_transactions WHERE location IS NOT NULL
    WINDOW place AS (PARTITION BY location)
)
SELECT transaction_id, location, amount,
       flagged_here / here AS location_rate, flagged_anywhere / anywhere AS overall_rate
FROM rated
WHERE amount > 4000 AND here >= 20 AND flagged_here > 0
  AND 2 * flagged_here * anywhere >= 3 * flagged_anywhere * here
