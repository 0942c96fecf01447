WITH days AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, process_date ORDER BY record_id DESC) = 1
), calendar AS (
    SELECT process_date,
           row_number() OVER (ORDER BY process_date) AS snapshot_no,
           lead(process_date) OVER (ORDER BY process_date) AS next_date
    FROM (SELECT DISTINCT process_date FROM bank_snapshots)
)
SELECT next_date AS process_date,
       earlier.geography,
       count(*) AS at_risk,
       count(*) FILTER (later.exited = 1) AS newly_exited,
       count(*) FILTER (later.customer_id IS NULL) AS vanished,
       100 * newly_exited / at_risk AS exit_rate,
       coalesce(sum(earlier.balance) FILTER (later.exited = 1 AND NOT isnan(earlier.balance)), 0) AS lost_balance
FROM days earlier
JOIN calendar ON calendar.process_date = earlier.process_date
LEFT JOIN days later ON later.customer_id = earlier.customer_id AND later.process_date = next_date
WHERE earlier.exited = 0 AND earlier.geography IS NOT NULL AND next_date IS NOT NULL
GROUP BY next_date, earlier.geography
