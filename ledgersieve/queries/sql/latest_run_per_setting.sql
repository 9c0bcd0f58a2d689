SELECT settings_id, etl_id, client_id, rec_file_name, status, response, entry_date,
       count(*) OVER (PARTITION BY settings_id) AS runs
FROM run_log
QUALIFY etl_id = max(etl_id) OVER (PARTITION BY settings_id)
