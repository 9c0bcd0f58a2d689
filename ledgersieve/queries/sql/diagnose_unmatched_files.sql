WITH compared AS (
    SELECT f.file_id, s.settings_id, f.tool_id = s.tool_id AS same_tool,
           starts_with(f.file_name, s.file_name_start) AS same_start,
           ends_with(substr(f.file_name, length(s.file_name_start) + 1), '.' || s.data_format) AS same_end,
           [translate(part, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR part IN [f.file_name, s.file_name_start, '.' || s.data_format]] AS folded
    FROM inbox_files f JOIN extract_settings s USING (client_id)
), nearest AS (
    SELECT file_id, settings_id,
           CASE WHEN same_tool AND same_start AND same_end THEN 0
                WHEN same_tool AND starts_with(folded[1], folded[2])
                     AND ends_with(substr(folded[1], length(folded[2]) + 1), folded[3]) THEN 1
                WHEN same_tool AND same_start THEN 2
                WHEN same_start AND same_end THEN 3 END AS distance
    FROM compared
    WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY distance, settings_id) = 1
)
SELECT file_id, client_id, tool_id, file_name,
       coalesce(['letter_case', 'extension', 'other_tool'][distance], 'unknown_name') AS reason, settings_id
FROM inbox_files LEFT JOIN nearest USING (file_id)
WHERE is_regular AND distance IS DISTINCT FROM 0
