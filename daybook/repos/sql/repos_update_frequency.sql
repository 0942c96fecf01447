WITH updates AS (
    SELECT DISTINCT full_name,
           try_cast(regexp_extract(updated_at, '^(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d)Z$', 1) AS TIMESTAMP)
               AS moment
    FROM repo_snapshots
), gaps AS (
    SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY full_name ORDER BY moment)) / 3600 AS gap FROM updates
)
SELECT full_name,
       count(moment) AS updates,
       min(moment) AS first_update,
       max(moment) AS last_update,
       median(gap) AS median_gap_hours
FROM gaps
GROUP BY full_name
