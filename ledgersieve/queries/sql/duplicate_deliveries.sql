SELECT file_id, md5(file_text) AS checksum, strlen(file_text) AS size_bytes,
       first_value(file_id) OVER (PARTITION BY client_id, file_text ORDER BY modified_at, file_id) AS original_file_id,
       original_file_id <> file_id AS is_duplicate
FROM inbox_files
WHERE is_regular AND file_text IS NOT NULL
