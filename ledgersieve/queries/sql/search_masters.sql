WITH searched AS (
    SELECT c.code_id, c.kind, c.code_name,
           unnest(CASE WHEN c.kind = 'erp' THEN [c.code_name, c.description]
                       WHEN c.kind = 'tool' THEN [c.code_name, c.description, c.short_code]
                       WHEN c.kind = 'file_type' AND t.code_id IS NOT NULL
                           THEN [c.code_name, c.short_code, t.code_name] END) AS content
    FROM master_codes c LEFT JOIN master_codes t ON t.code_id = c.tool_id AND t.kind = 'tool'
)
SELECT DISTINCT term, code_id, kind, code_name
FROM searched
JOIN (VALUES ('ledger'), ('BALS'), ('%')) terms(term)
  ON contains(translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), lower(term))
