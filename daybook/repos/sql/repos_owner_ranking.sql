WITH latest AS (
    FROM repo_snapshots QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC) = 1
)
SELECT owner,
       count(*) AS project_count,
       sum(coalesce(stars, 0))::BIGINT AS total_stars,
       count(DISTINCT language) FILTER (language NOT IN ('', 'None', 'nan')) AS languages,
       first(full_name ORDER BY coalesce(stars, 0) DESC, full_name) AS top_repository,
       rank() OVER (ORDER BY count(*) DESC) AS place
FROM latest
WHERE owner NOT IN ('', 'None', 'nan')
GROUP BY owner
