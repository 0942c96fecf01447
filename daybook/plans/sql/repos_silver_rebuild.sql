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
), top_10_most_starred AS (
    SELECT process_date,
           (row_number() OVER (
               PARTITION BY process_date ORDER BY stars DESC, full_name, language, url))::INT AS place,
           full_name, stars, language, url
    FROM cleaned
    WHERE stars > 0
    QUALIFY place <= 10
), top_10_most_recent AS (
    SELECT process_date,
           (row_number() OVER (
               PARTITION BY process_date ORDER BY updated_at DESC, full_name, stars, language, url))::INT AS place,
           full_name, updated_at, stars, language, url
    FROM cleaned
    WHERE updated_at <> ''
    QUALIFY place <= 10
), distribution_by_language AS (
    SELECT process_date,
           (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, language))::INT AS place,
           language,
           count(*) AS count
    FROM repo_snapshots
    WHERE language NOT IN ('', 'None', 'nan')
    GROUP BY process_date, language
), top_10_topics AS (
    SELECT process_date,
           (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, topic))::INT AS place,
           topic,
           count(*) AS count
    FROM (SELECT process_date, unnest(topics) AS topic FROM repo_snapshots)
    WHERE topic <> ''
    GROUP BY process_date, topic
    QUALIFY place <= 10
), avg_stars_by_language AS (
    SELECT process_date,
           (row_number() OVER (PARTITION BY process_date ORDER BY avg(stars) DESC, language))::INT AS place,
           language,
           round(avg(stars)::DECIMAL(38, 8), 2)::DOUBLE AS avg_stars,
           count(*) AS project_count
    FROM repo_snapshots
    WHERE language NOT IN ('', 'None', 'nan') AND stars > 0
    GROUP BY process_date, language
), top_10_trending AS (
    SELECT process_date,
           (row_number() OVER (
               PARTITION BY process_date ORDER BY points DESC, full_name, stars, language, updated_at, url))::INT AS place,
           full_name, stars, language, updated_at,
           ((200 * points + maximum) // (2 * maximum::HUGEINT)) / 100 AS trending_score,
           url
    FROM scored
    WHERE stars > 0 AND updated_at <> ''
    QUALIFY place <= 10
), top_10_prolific_owners AS (
    SELECT process_date,
           (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, owner))::INT AS place,
           owner,
           count(*) AS project_count
    FROM repo_snapshots
    WHERE owner NOT IN ('', 'None', 'nan')
    GROUP BY process_date, owner
    QUALIFY place <= 10
), summary_stats AS (
    SELECT process_date,
           count(*) AS total_projects,
           count(*) FILTER (stars > 0) AS projects_with_stars,
           count(*) FILTER (description NOT IN ('', 'None', 'nan')) AS projects_with_description,
           count(DISTINCT language) FILTER (language NOT IN ('', 'None', 'nan')) AS projects_by_language_count,
           count(DISTINCT owner) FILTER (owner NOT IN ('', 'None', 'nan')) AS unique_owners,
           least(10, len(list_distinct([topic FOR topic IN flatten(list(topics)) IF topic <> ''])))
               AS unique_topics
    FROM repo_snapshots
    GROUP BY process_date
), entries(process_date, section, item, entry) AS (
    SELECT process_date, 'top_10_most_starred', place, to_json(entry)
    FROM top_10_most_starred entry
    UNION ALL
    SELECT process_date, 'top_10_most_recent', place, to_json(entry)
    FROM top_10_most_recent entry
    UNION ALL
    SELECT process_date, 'distribution_by_language', place, to_json(entry)
    FROM distribution_by_language entry
    UNION ALL
    SELECT process_date, 'top_10_topics', place, to_json(entry)
    FROM top_10_topics entry
    UNION ALL
    SELECT process_date, 'avg_stars_by_language', place, to_json(entry)
    FROM avg_stars_by_language entry
    UNION ALL
    SELECT process_date, 'top_10_trending', place, to_json(entry)
    FROM top_10_trending entry
    UNION ALL
    SELECT process_date, 'top_10_prolific_owners', place, to_json(entry)
    FROM top_10_prolific_owners entry
    UNION ALL
    SELECT process_date, 'summary_stats', 0, to_json(entry)
    FROM summary_stats entry
), leaves AS (
    SELECT *, field IN ('full_name', 'language', 'url', 'updated_at', 'topic', 'owner') AS is_text
    FROM (SELECT *, unnest(json_keys(entry)) AS field FROM entries)
    WHERE field NOT IN ('process_date', 'place')
)
SELECT process_date, section, item, field,
       if(is_text, NULL, entry ->> field)::DOUBLE AS num_value,
       if(is_text, entry ->> field, NULL) AS text_value
FROM leaves
