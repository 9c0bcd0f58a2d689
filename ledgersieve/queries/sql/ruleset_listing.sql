SELECT r.ruleset_id, r.ruleset_name, t.code_name AS tool_name, f.code_name AS dest_file_name,
       (SELECT count(*) FROM extract_settings s WHERE s.ruleset_id = r.ruleset_id) AS settings_count
FROM rulesets r
JOIN master_codes t ON t.code_id = r.tool_id AND t.kind = 'tool'
JOIN master_codes f ON f.code_id = r.dest_file_id AND f.kind = 'file_type'
