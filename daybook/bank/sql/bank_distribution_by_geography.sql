SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY count DESC, geography)::INTEGER AS place
FROM (
    SELECT process_date,
           geography,
           count(*) AS count
    FROM bank_snapshots
    WHERE geography IS NOT NULL
    GROUP BY ALL
)
