SELECT process_date,
       (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, owner))::INT AS place,
       owner,
       count(*) AS project_count
FROM repo_snapshots
WHERE owner NOT IN ('', 'None', 'nan')
GROUP BY process_date, owner
QUALIFY place <= 10
