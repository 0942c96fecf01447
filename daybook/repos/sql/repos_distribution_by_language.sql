SELECT process_date,
       (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, language))::INT AS place,
       language,
       count(*) AS count
FROM repo_snapshots
WHERE language NOT IN ('', 'None', 'nan')
GROUP BY process_date, language
