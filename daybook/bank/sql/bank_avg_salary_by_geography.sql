SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY avg_salary DESC, geography)::INTEGER AS place
FROM (
    WITH records AS (
        SELECT * REPLACE (
            if(isnan(balance), NULL, balance) AS balance,
            if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
        FROM bank_snapshots
    )
    SELECT process_date,
           geography,
           round(avg(estimated_salary::DECIMAL(28, 6))::DECIMAL(38, 8), 2)::DOUBLE AS avg_salary,
           count(*) AS customer_count
    FROM records
    WHERE geography IS NOT NULL AND estimated_salary IS NOT NULL
    GROUP BY ALL
)
