WITH records AS (
    SELECT 'file' AS source, process_date, customer_id::VARCHAR AS key FROM bank_snapshots
    UNION ALL
    SELECT 'web', process_date, full_name FROM repo_snapshots
), stored AS (
    SELECT source, process_date, count(*) AS size, count(key) AS keyed, count(DISTINCT key) AS keys,
           lag(count(*)) OVER (PARTITION BY source ORDER BY process_date) AS previous
    FROM records
    GROUP BY source, process_date
), calendar AS (
    SELECT source, unnest(generate_series(min(process_date), max(process_date), INTERVAL 1 DAY))::DATE AS process_date
    FROM stored
    GROUP BY source
)
SELECT source, process_date,
       size IS NULL AS missing,
       coalesce(size, 0) AS records,
       coalesce(keys, 0) AS distinct_keys,
       coalesce(keyed - keys, 0) AS repeated_records,
       100 * (size - previous) / previous AS change_percent
FROM calendar
LEFT JOIN stored USING (source, process_date)
