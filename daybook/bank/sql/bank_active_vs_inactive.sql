SELECT *, row_number() OVER (PARTITION BY process_date ORDER BY flag DESC)::INTEGER AS place
FROM (
    SELECT process_date, is_active_member AS flag, is_active_member <> 0 AS is_active, count(*) AS count
    FROM bank_snapshots
    WHERE is_active_member IS NOT NULL
    GROUP BY process_date, is_active_member
)
