WITH days AS (
    FROM repo_snapshots WHERE stars > 0
    QUALIFY row_number() OVER (PARTITION BY full_name, process_date ORDER BY fetched_at DESC) = 1
)
SELECT full_name, process_date,
       lag(process_date) OVER timeline AS previous_date,
       stars,
       stars - lag(stars) OVER timeline AS gained,
       gained / (process_date - previous_date) AS gained_per_day,
       100 * gained::DOUBLE / lag(stars) OVER timeline AS growth_percent
FROM days
WINDOW timeline AS (PARTITION BY full_name ORDER BY process_date)
QUALIFY previous_date IS NOT NULL
