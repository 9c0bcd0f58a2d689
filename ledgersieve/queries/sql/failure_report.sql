WITH failed AS (
    SELECT client_id, rec_file_name, count(*) AS failures, max(entry_date) AS last_failed_at,
           list_sort(list(DISTINCT response)) AS messages
    FROM run_log
    WHERE status = 400
    GROUP BY client_id, rec_file_name
)
SELECT f.client_id, f.rec_file_name, c.client_name, c.client_email, f.failures, f.last_failed_at, f.messages,
       EXISTS (SELECT 1 FROM run_log l
               WHERE l.status = 200 AND l.client_id = f.client_id AND l.rec_file_name = f.rec_file_name
                 AND l.entry_date > f.last_failed_at) AS mended
FROM failed f JOIN erp_clients c ON c.client_id = f.client_id
