WITH cleaned AS (
    SELECT * REPLACE (
        if(full_name NOT IN ('None', 'nan'), full_name, '') AS full_name,
        if(language NOT IN ('None', 'nan'), language, '') AS language,
        if(updated_at NOT IN ('None', 'nan'), updated_at, '') AS updated_at,
        if(url NOT IN ('None', 'nan'), url, '') AS url,
        coalesce(stars, 0) AS stars)
    FROM repo_snapshots
)
SELECT process_date,
       (row_number() OVER (
           PARTITION BY process_date ORDER BY updated_at DESC, full_name, stars, language, url))::INT AS place,
       full_name, updated_at, stars, language, url
FROM cleaned
WHERE updated_at <> ''
QUALIFY place <= 10
