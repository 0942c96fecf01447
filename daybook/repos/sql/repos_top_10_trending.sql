WITH cleaned AS (
    SELECT * REPLACE (
        if(full_name NOT IN ('None', 'nan'), full_name, '') AS full_name,
        if(language NOT IN ('None', 'nan'), language, '') AS language,
        if(updated_at NOT IN ('None', 'nan'), updated_at, '') AS updated_at,
        if(url NOT IN ('None', 'nan'), url, '') AS url,
        coalesce(stars, 0) AS stars)
    FROM repo_snapshots
), scored AS (
    SELECT *,
           max(stars) OVER (PARTITION BY process_date) AS maximum,
           60 * stars::HUGEINT + if(updated_at >= process_date::VARCHAR, 40, 20) * maximum::HUGEINT AS points
    FROM cleaned
)
SELECT process_date,
       (row_number() OVER (
           PARTITION BY process_date ORDER BY points DESC, full_name, stars, language, updated_at, url))::INT AS place,
       full_name, stars, language, updated_at,
       ((200 * points + maximum) // (2 * maximum::HUGEINT)) / 100 AS trending_score,
       url
FROM scored
WHERE stars > 0 AND updated_at <> ''
QUALIFY place <= 10
