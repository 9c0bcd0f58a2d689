SELECT a.settings_id AS low_id, b.settings_id AS high_id, client_id,
       a.file_name_start AS low_prefix, b.file_name_start AS high_prefix
FROM extract_settings a JOIN extract_settings b USING (client_id, tool_id, dest_file_id)
WHERE a.settings_id < b.settings_id
  AND (starts_with(a.file_name_start, b.file_name_start) OR starts_with(b.file_name_start, a.file_name_start))
