SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY flag DESC)::INTEGER AS place
FROM (
    WITH rates AS (
        SELECT process_date, round((100 * count(*) FILTER (exited = 1) / count(*))::DECIMAL(38, 8), 2)::DOUBLE AS churn_rate
        FROM bank_snapshots
        GROUP BY ALL
    )
    SELECT process_date, records.exited AS flag, records.exited <> 0 AS exited, count(*) AS count, churn_rate
    FROM bank_snapshots records
    JOIN rates USING (process_date)
    WHERE records.exited IS NOT NULL
    GROUP BY process_date, records.exited, churn_rate
)
