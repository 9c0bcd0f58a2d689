SELECT f.file_id, s.settings_id, f.file_name,
       CASE WHEN s.column_delimiter = 'pipe' THEN '|' WHEN s.column_delimiter = 'comma' THEN ','
            WHEN s.settings_id IS NOT NULL THEN chr(9) END AS separator,
       count(s.settings_id) OVER (PARTITION BY f.file_id) AS match_count
FROM inbox_files f
LEFT JOIN extract_settings s
  ON s.client_id = f.client_id AND s.tool_id = f.tool_id AND starts_with(f.file_name, s.file_name_start)
 AND ends_with(substr(f.file_name, length(s.file_name_start) + 1), '.' || s.data_format)
WHERE f.is_regular
