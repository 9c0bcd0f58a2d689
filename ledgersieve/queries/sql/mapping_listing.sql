SELECT s.settings_id,
       IF(m.detail_id IS NULL, 0, row_number() OVER (PARTITION BY s.settings_id ORDER BY m.ordinal, m.detail_id))::INT
           AS column_no,
       s.client_id, s.erp_id, s.tool_id, s.dest_file_id, s.file_name_start, m.source_column, m.dest_column
FROM extract_settings s
LEFT JOIN column_mappings m ON m.settings_id = s.settings_id
