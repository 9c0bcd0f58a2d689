SELECT (SELECT count(*) FROM erp_clients) AS client_count,
       (SELECT count(*) FROM master_codes WHERE kind = 'file_type') AS file_type_count,
       (SELECT count(*) FROM run_schedules) AS schedule_count,
       (SELECT count(*) FROM run_log WHERE status = 200) AS success_count,
       (SELECT count(*) FROM run_log WHERE status = 400) AS failed_count
