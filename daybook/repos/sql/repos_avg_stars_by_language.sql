SELECT process_date,
       (row_number() OVER (PARTITION BY process_date ORDER BY avg(stars) DESC, language))::INT AS place,
       language,
       round(avg(stars)::DECIMAL(38, 8), 2)::DOUBLE AS avg_stars,
       count(*) AS project_count
FROM repo_snapshots
WHERE language NOT IN ('', 'None', 'nan') AND stars > 0
GROUP BY process_date, language
