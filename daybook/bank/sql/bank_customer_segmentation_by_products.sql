SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY num_products)::INTEGER AS place
FROM (
    SELECT process_date,
           num_of_products AS num_products,
           count(*) AS count
    FROM bank_snapshots
    WHERE num_of_products IS NOT NULL
    GROUP BY ALL
)
