SELECT f.file_id, l.etl_id, l.status, (epoch_us(l.entry_date) - epoch_us(f.modified_at)) // 1000000 AS delay_seconds
FROM inbox_files f
LEFT JOIN run_log l
  ON l.client_id = f.client_id AND l.tool_id = f.tool_id AND l.rec_file_name = f.file_name
 AND l.entry_date BETWEEN f.modified_at AND f.modified_at + INTERVAL 24 HOUR
WHERE f.is_regular
QUALIFY row_number() OVER (PARTITION BY f.file_id ORDER BY l.entry_date, l.etl_id) = 1
