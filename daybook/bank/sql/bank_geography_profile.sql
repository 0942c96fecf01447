WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
)
SELECT process_date,
       geography,
       count(*) AS total_customers,
       count(*) FILTER (exited = 1) AS churned,
       round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate,
       count(estimated_salary) AS salary_count,
       round(avg(estimated_salary::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
       count(age) AS age_count,
       round(avg(age)::DECIMAL(38, 8), 1)::DOUBLE AS avg_age
FROM records
WHERE geography IS NOT NULL
GROUP BY ALL
