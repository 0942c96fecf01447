SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY count DESC, gender)::INTEGER AS place
FROM (
    SELECT process_date,
           gender,
           count(*) AS count
    FROM bank_snapshots
    WHERE gender IS NOT NULL
    GROUP BY ALL
)
