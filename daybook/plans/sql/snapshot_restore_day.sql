SELECT *
FROM repo_snapshots
WHERE process_date = (
    SELECT min(process_date) FROM (SELECT DISTINCT process_date FROM repo_snapshots ORDER BY 1 DESC LIMIT 2)
)
