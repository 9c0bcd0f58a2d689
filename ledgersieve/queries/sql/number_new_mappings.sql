WITH positions AS (
    SELECT edit_id, source_cols, dest_cols, generate_subscripts(source_cols, 1)::INTEGER AS ordinal
    FROM config_edits
    WHERE edit_type = 'save_settings'
)
SELECT edit_id, ordinal, source_cols[ordinal] AS source_column, dest_cols[ordinal] AS dest_column,
       len(dest_cols) <= len(source_cols) AS is_complete
FROM positions
WHERE ordinal <= len(dest_cols)
