SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY avg_age DESC, geography)::INTEGER AS place
FROM (
    SELECT process_date,
           geography,
           round(avg(age)::DECIMAL(38, 8), 1)::DOUBLE AS avg_age,
           count(*) AS customer_count
    FROM bank_snapshots
    WHERE geography IS NOT NULL AND age IS NOT NULL
    GROUP BY ALL
)
