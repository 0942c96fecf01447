WITH latest AS (
    FROM bank_snapshots
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY process_date DESC, record_id DESC) = 1
), seen AS (
    SELECT customer_id,
           min(process_date) AS first_seen,
           max(process_date) AS last_seen,
           count(DISTINCT process_date) AS days_seen
    FROM bank_snapshots
    GROUP BY ALL
)
SELECT * EXCLUDE (record_id, process_date), last_seen = (SELECT max(process_date) FROM bank_snapshots) AS in_latest
FROM latest
JOIN seen USING (customer_id)
