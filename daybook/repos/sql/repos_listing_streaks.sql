WITH calendar AS (
    SELECT process_date,
           row_number() OVER (ORDER BY process_date) AS snapshot_no,
           lead(process_date) OVER (ORDER BY process_date) AS next_date
    FROM (SELECT DISTINCT process_date FROM repo_snapshots)
), numbered AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY full_name ORDER BY process_date) AS run
    FROM (SELECT DISTINCT full_name, process_date FROM repo_snapshots) JOIN calendar USING (process_date)
), runs AS (
    SELECT full_name, count(*) AS days, min(process_date) AS start, bool_or(next_date IS NULL) AS ongoing
    FROM numbered
    GROUP BY full_name, run
)
SELECT full_name,
       sum(days)::BIGINT AS days_listed,
       count(*) AS streaks,
       max(days) AS longest_streak,
       first(start ORDER BY days DESC, start) AS longest_from,
       coalesce(max(days) FILTER (ongoing), 0) AS current_streak
FROM runs
GROUP BY full_name
