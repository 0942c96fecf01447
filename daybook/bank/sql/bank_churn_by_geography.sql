SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY churned DESC, geography)::INTEGER AS place
FROM (
    SELECT process_date,
           geography,
           count(*) AS total_customers,
           count(*) FILTER (exited = 1) AS churned,
           round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate
    FROM bank_snapshots
    WHERE geography IS NOT NULL
    GROUP BY ALL
)
