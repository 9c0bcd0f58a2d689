SELECT client_id, erp_id, tool_id, dest_file_id, settings_id, file_name_start,
       (SELECT count(*) FROM column_mappings m WHERE m.settings_id = s.settings_id) AS mapped_columns
FROM extract_settings s
