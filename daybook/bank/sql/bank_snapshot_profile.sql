WITH records AS (
    SELECT * REPLACE (
        if(isnan(balance), NULL, balance) AS balance,
        if(isnan(estimated_salary), NULL, estimated_salary) AS estimated_salary)
    FROM bank_snapshots
), cells AS (
    SELECT process_date, 'customer_id' AS column_name, customer_id::VARCHAR AS text, customer_id AS size FROM records
    UNION ALL SELECT process_date, 'surname', surname, length(surname) FROM records
    UNION ALL SELECT process_date, 'credit_score', credit_score::VARCHAR, credit_score FROM records
    UNION ALL SELECT process_date, 'geography', geography, length(geography) FROM records
    UNION ALL SELECT process_date, 'gender', gender, length(gender) FROM records
    UNION ALL SELECT process_date, 'age', age::VARCHAR, age FROM records
    UNION ALL SELECT process_date, 'tenure', tenure::VARCHAR, tenure FROM records
    UNION ALL SELECT process_date, 'balance', (balance + 0)::VARCHAR, balance FROM records
    UNION ALL SELECT process_date, 'num_of_products', num_of_products::VARCHAR, num_of_products FROM records
    UNION ALL SELECT process_date, 'is_active_member', is_active_member::VARCHAR, is_active_member FROM records
    UNION ALL SELECT process_date, 'estimated_salary', (estimated_salary + 0)::VARCHAR, estimated_salary FROM records
    UNION ALL SELECT process_date, 'exited', exited::VARCHAR, exited FROM records
)
SELECT process_date, column_name,
       count(*) AS records,
       count(*) - count(text) AS null_count,
       count(DISTINCT text) AS distinct_count,
       min(size)::DOUBLE AS lowest,
       max(size)::DOUBLE AS highest
FROM cells
GROUP BY ALL
