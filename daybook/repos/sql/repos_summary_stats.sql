SELECT process_date,
       count(*) AS total_projects,
       count(*) FILTER (stars > 0) AS projects_with_stars,
       count(*) FILTER (description NOT IN ('', 'None', 'nan')) AS projects_with_description,
       count(DISTINCT language) FILTER (language NOT IN ('', 'None', 'nan')) AS projects_by_language_count,
       count(DISTINCT owner) FILTER (owner NOT IN ('', 'None', 'nan')) AS unique_owners,
       len(list_distinct([topic FOR topic IN flatten(list(topics)) IF topic <> ''])) AS distinct_topics,
       least(10, distinct_topics) AS unique_topics
FROM repo_snapshots
GROUP BY process_date
