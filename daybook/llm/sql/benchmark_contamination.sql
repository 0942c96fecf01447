WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS size
    FROM benchmark
    WHERE text IS NOT NULL
), windows AS (
    SELECT item_id, size,
        unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM item_words
    WHERE size > 0
), sized AS (
    SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM windows)) AS size FROM doc_words
), runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
        unnest([array_to_string(words[start:start + size - 1], ' ') FOR start IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item_id, unnest(range(first, first + size)) AS word
    FROM runs JOIN windows USING (passage)
), totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * totals.n_hit >= len(words), false) AS contaminated
FROM doc_words LEFT JOIN totals USING (doc_id)
