WITH cleaned AS (
    SELECT * REPLACE (
        if(full_name NOT IN ('None', 'nan'), full_name, '') AS full_name,
        if(language NOT IN ('None', 'nan'), language, '') AS language,
        if(url NOT IN ('None', 'nan'), url, '') AS url,
        coalesce(stars, 0) AS stars)
    FROM repo_snapshots
)
SELECT process_date,
       (row_number() OVER (
           PARTITION BY process_date ORDER BY stars DESC, full_name, language, url))::INT AS place,
       full_name, stars, language, url
FROM cleaned
WHERE stars > 0
QUALIFY place <= 10
