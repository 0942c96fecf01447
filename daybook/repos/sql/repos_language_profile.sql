SELECT process_date, language,
       count(*) AS projects,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY process_date))::DECIMAL(38, 8), 2)::DOUBLE
           AS share_percent,
       count(*) FILTER (stars > 0) AS starred_projects,
       round((avg(stars) FILTER (stars > 0))::DECIMAL(38, 8), 2)::DOUBLE AS avg_stars
FROM repo_snapshots
WHERE language NOT IN ('', 'None', 'nan')
GROUP BY process_date, language
