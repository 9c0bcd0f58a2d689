SELECT r.scheduler_id, (row_number() OVER (ORDER BY r.scheduler_id) - 1) // 15 + 1 AS page_no, c.client_name,
       e.code_name AS erp_name, t.code_name AS tool_name, f.short_code AS dest_short, s.settings_id,
       s.file_name_start AS prefix, r.date_from, r.active
FROM run_schedules r
JOIN extract_settings s
  ON regexp_full_match(r.file_name_start, '[0-9]+') AND TRY_CAST(r.file_name_start AS BIGINT) = s.settings_id
JOIN erp_clients c ON c.client_id = r.client_id
JOIN master_codes e ON e.code_id = r.erp_id AND e.kind = 'erp'
JOIN master_codes t ON t.code_id = r.tool_id AND t.kind = 'tool'
JOIN master_codes f ON f.code_id = r.dest_file_id AND f.kind = 'file_type'
