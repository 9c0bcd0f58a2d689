WITH saves AS (
    SELECT * FROM config_edits
    WHERE edit_type = 'save_client' AND client_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY edited_at DESC, edit_id DESC) = 1
), sides AS (
    SELECT client_id, erp_ids, tool_ids, 'add' AS side FROM saves
    UNION ALL
    SELECT client_id, erp_ids, tool_ids, 'remove' FROM erp_clients WHERE client_id IN (SELECT client_id FROM saves)
), links AS (
    SELECT client_id, 'erp' AS link_kind, unnest(erp_ids) AS link_id, side FROM sides
    UNION ALL
    SELECT client_id, 'tool', unnest(tool_ids), side FROM sides
)
SELECT client_id, link_kind, link_id, min(side) AS change_kind
FROM links
WHERE link_id IS NOT NULL
GROUP BY client_id, link_kind, link_id
HAVING min(side) = max(side)
