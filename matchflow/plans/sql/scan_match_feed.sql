-- uses: landed_documents
SELECT file_id, position, id, document ->> 'name' AS name, document ->> 'category' AS category,
       TRY_CAST(document ->> 'round' AS INT) AS round, document ->> 'played_at' AS played_at,
       document ->> 'court' AS court, TRY_CAST(document ->> 'court_order' AS INT) AS court_order,
       document ->> 'status' AS status, document ->> 'started_time' AS started_time,
       document ->> '$.connections.tournament' AS tournament,
       [p.id FOR p IN from_json(document -> '$.players.team_1', '[{"id": "BIGINT"}]')] AS team_1_ids,
       [p.id FOR p IN from_json(document -> '$.players.team_2', '[{"id": "BIGINT"}]')] AS team_2_ids
FROM landed_documents WHERE feed = 'match'
