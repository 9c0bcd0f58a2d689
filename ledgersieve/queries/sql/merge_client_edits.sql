WITH versions AS (
    SELECT client_id, client_name, client_short, erp_ids, tool_ids, NULL AS edited_at, NULL AS edit_id FROM erp_clients
    UNION ALL
    SELECT client_id, new_name, client_short, erp_ids, tool_ids, edited_at, edit_id
    FROM config_edits
    WHERE edit_type = 'save_client' AND client_id IS NOT NULL
)
SELECT client_id, client_name, client_short,
       list_sort(list_distinct(coalesce(erp_ids, []))) AS erp_ids,
       list_sort(list_distinct(coalesce(tool_ids, []))) AS tool_ids,
       CASE WHEN edit_id IS NULL THEN 'kept'
            WHEN client_id IN (SELECT client_id FROM erp_clients) THEN 'updated'
            ELSE 'inserted' END AS change_kind
FROM versions v
WHERE NOT EXISTS (SELECT 1 FROM config_edits e WHERE e.edit_type = 'delete_client' AND e.client_id = v.client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
