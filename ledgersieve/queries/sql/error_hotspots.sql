WITH messages AS (
    SELECT client_id, dest_file_id, entry_date,
           unnest(CASE WHEN starts_with(response, 'Unable to apply the rule ') THEN [response]
                       ELSE list_distinct(regexp_extract_all(response, '\{''[^'']*'': ''([^'']*)''\}', 1)) END) AS message
    FROM run_log
    WHERE status = 400
)
SELECT client_id, dest_file_id,
       (row_number() OVER (PARTITION BY client_id, dest_file_id ORDER BY count(*) DESC, message))::INTEGER AS place,
       message, count(*) AS runs, max(entry_date) AS last_seen_at
FROM messages
GROUP BY client_id, dest_file_id, message
QUALIFY place <= 5
