WITH latest AS (
    FROM repo_snapshots QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC) = 1
), seen AS (
    SELECT full_name,
           min(process_date) AS first_seen,
           max(process_date) AS last_seen,
           count(DISTINCT fetched_at) AS fetches
    FROM repo_snapshots
    GROUP BY ALL
)
SELECT * EXCLUDE (process_date)
FROM latest
JOIN seen USING (full_name)
