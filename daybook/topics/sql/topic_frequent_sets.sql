WITH RECURSIVE latest AS (
    FROM repo_snapshots QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC) = 1
), mentions AS (
    SELECT DISTINCT * FROM (SELECT full_name, unnest(topics) AS topic FROM latest) WHERE topic <> ''
), total AS (
    SELECT count(DISTINCT full_name) FROM mentions
), frequent AS (
    SELECT []::VARCHAR[] AS topic_set, list(DISTINCT full_name) AS holders FROM mentions
    UNION ALL
    SELECT list_append(topic_set, topic), list(full_name)
    FROM (SELECT topic_set, unnest(holders) AS full_name FROM frequent) JOIN mentions USING (full_name)
    WHERE topic > coalesce(topic_set[-1], '')
    GROUP BY topic_set, topic
    HAVING count(*) >= 3 AND 500 * count(*) >= (FROM total)
)
SELECT topic_set, len(topic_set)::INT AS set_size, len(holders) AS repositories, len(holders) / (FROM total) AS support
FROM frequent
WHERE len(topic_set) > 0
