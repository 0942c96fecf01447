WITH days AS (
    FROM repo_snapshots
    QUALIFY row_number() OVER (PARTITION BY full_name, process_date ORDER BY fetched_at DESC) = 1
), calendar AS (
    SELECT process_date,
           row_number() OVER (ORDER BY process_date) AS snapshot_no,
           lead(process_date) OVER (ORDER BY process_date) AS next_date
    FROM (SELECT DISTINCT process_date FROM repo_snapshots)
), scored AS (
    SELECT *,
           max(stars) OVER (PARTITION BY process_date) AS maximum,
           60 * stars::HUGEINT + if(updated_at >= process_date::VARCHAR, 40, 20) * maximum::HUGEINT AS points
    FROM days
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY process_date, language ORDER BY points DESC, full_name))::INT AS place
    FROM scored JOIN calendar USING (process_date)
    WHERE stars > 0 AND language NOT IN ('', 'None', 'nan') AND updated_at NOT IN ('', 'None', 'nan')
)
SELECT today.process_date, today.language, today.place, today.full_name, today.stars,
       today.points / today.maximum AS trending_score,
       earlier.place AS previous_place
FROM ranked today
LEFT JOIN ranked earlier
    ON earlier.next_date = today.process_date AND earlier.language = today.language
    AND earlier.full_name = today.full_name
WHERE today.place <= 10
