WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
)
SELECT process_date,
       count(*) AS total_customers,
       count(DISTINCT geography) AS countries,
       round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate,
       count(*) FILTER (credit_score >= 700) AS high_score_count,
       round((100 * count(*) FILTER (credit_score >= 700) / count(*))::DECIMAL(38, 8), 2)::DOUBLE
           AS high_score_percentage,
       round(avg(age)::DECIMAL(38, 8), 1)::DOUBLE AS avg_age,
       round(avg(estimated_salary::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
       round(avg(credit_score)::DECIMAL(38, 8), 1)::DOUBLE AS avg_credit_score,
       min(balance) AS min_balance,
       max(balance) AS max_balance,
       round(avg(balance::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_balance,
       count(balance) AS customers_with_balance,
       min(tenure) AS min_tenure_years,
       max(tenure) AS max_tenure_years,
       round(avg(tenure)::DECIMAL(38, 8), 1)::DOUBLE AS avg_tenure_years,
       count(tenure) AS customers_with_tenure
FROM records
GROUP BY ALL
