-- Landed match documents, flattened.
-- uses: landed_documents
WITH teams AS (
    SELECT *, from_json(document -> '$.players.team_1', '[{"name": "VARCHAR", "side": "VARCHAR"}]') AS t1,
              from_json(document -> '$.players.team_2', '[{"name": "VARCHAR", "side": "VARCHAR"}]') AS t2
    FROM landed_documents WHERE feed = 'match'
)
SELECT file_id, position, id, document ->> 'played_at' AS played_at, document ->> 'category' AS category,
       document ->> 'round_name' AS round_name,
       coalesce([p.name FOR p IN t1 IF lower(p.side) = 'backhand'][-1], t1[1].name) AS team_1_backhand,
       coalesce([p.name FOR p IN t1 IF lower(p.side) = 'drive'][-1], t1[2].name) AS team_1_drive,
       coalesce([p.name FOR p IN t2 IF lower(p.side) = 'backhand'][-1], t2[1].name) AS team_2_backhand,
       coalesce([p.name FOR p IN t2 IF lower(p.side) = 'drive'][-1], t2[2].name) AS team_2_drive,
       document ->> 'score' AS score, document ->> 'winner' AS winner, document ->> 'duration' AS duration
FROM teams
