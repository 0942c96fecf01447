WITH RECURSIVE latest AS (
    FROM repo_snapshots QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY fetched_at DESC) = 1
), mentions AS (
    SELECT DISTINCT * FROM (SELECT full_name, unnest(topics) AS topic FROM latest) WHERE topic <> ''
), usage AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS repositories FROM mentions
), pairs AS (
    SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS together,
           a.repositories AS count_a, b.repositories AS count_b
    FROM usage a JOIN usage b ON a.full_name = b.full_name AND a.topic <> b.topic
    GROUP BY ALL
    HAVING together >= 2
), reach AS (
    SELECT topic, topic AS reached FROM mentions
    UNION
    SELECT topic, topic_b FROM reach JOIN pairs ON topic_a = reached WHERE 10 * together >= count_a + count_b - together
)
SELECT topic, repositories, min(reached) AS group_name, count(*) AS group_size
FROM reach
JOIN (SELECT DISTINCT topic, repositories FROM usage) USING (topic)
GROUP BY ALL
