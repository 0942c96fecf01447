SELECT process_date,
       (row_number() OVER (PARTITION BY process_date ORDER BY count(*) DESC, topic))::INT AS place,
       topic,
       count(*) AS count
FROM (SELECT process_date, unnest(topics) AS topic FROM repo_snapshots)
WHERE topic <> ''
GROUP BY process_date, topic
QUALIFY place <= 10
