SELECT 'file_type' AS chart, c.short_code AS item, c.short_code AS label, count(*) AS runs
FROM run_log l JOIN master_codes c ON c.code_id = l.dest_file_id AND c.kind = 'file_type'
GROUP BY c.short_code
UNION ALL
SELECT 'client', client_short, client_short, count(*)
FROM run_log JOIN erp_clients USING (client_id)
GROUP BY client_short
UNION ALL
SELECT 'status', status::VARCHAR, CASE status WHEN 200 THEN 'Success' ELSE 'Fail' END, count(*)
FROM run_log
GROUP BY status
UNION ALL
SELECT 'exec_type', exec_type, exec_type, count(*)
FROM run_log
GROUP BY exec_type
