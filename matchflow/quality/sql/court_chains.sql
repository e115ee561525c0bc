-- uses: current_documents
WITH RECURSIVE links AS (
    SELECT m.id, before.id AS parent
    FROM current_documents m LEFT JOIN current_documents before ON m.connections.prev = '/v1/matches/' || before.id
), walk AS (
    SELECT id, id AS root_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.id, root_id, depth + 1 FROM walk JOIN links ON parent = walk.id
)
SELECT id, root_id, depth FROM links LEFT JOIN walk USING (id)
