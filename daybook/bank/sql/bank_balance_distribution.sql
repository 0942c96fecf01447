WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
)
SELECT process_date,
       min(balance) AS min_balance,
       max(balance) AS max_balance,
       round(avg(balance::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_balance,
       count(balance) AS customers_with_balance
FROM records
GROUP BY ALL
