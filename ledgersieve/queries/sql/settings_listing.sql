SELECT s.settings_id, c.client_name, e.code_name AS erp_name, t.code_name AS tool_name,
       f.code_name AS dest_file_name, r.ruleset_name, s.file_name_start
FROM extract_settings s
JOIN erp_clients c ON c.client_id = s.client_id
JOIN master_codes e ON e.code_id = s.erp_id AND e.kind = 'erp'
JOIN master_codes t ON t.code_id = s.tool_id AND t.kind = 'tool'
JOIN master_codes f ON f.code_id = s.dest_file_id AND f.kind = 'file_type'
JOIN rulesets r ON r.ruleset_id = s.ruleset_id
