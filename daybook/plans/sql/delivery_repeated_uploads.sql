WITH uploads AS (
    SELECT 'archive' AS kind, 'file' AS source, process_date, archive_id AS upload_id, content FROM bank_archives
    UNION ALL
    SELECT 'stored_file', source, process_date, file_id, encode(content) FROM bronze_files
)
SELECT kind, source, process_date,
       sha256(content) AS sha256,
       octet_length(content) AS bytes,
       count(*) AS copies,
       min(upload_id) AS first_id
FROM uploads
WHERE octet_length(content) > 0
GROUP BY kind, source, process_date, content
HAVING copies > 1
