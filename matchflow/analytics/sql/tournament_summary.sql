-- uses: current_documents
WITH listed AS (
    SELECT *, connections.tournament, coalesce([p.id FOR p IN players.team_1], []) AS ids_1,
              coalesce([p.id FOR p IN players.team_2], []) AS ids_2
    FROM current_documents WHERE connections.tournament IS NOT NULL
)
SELECT tournament, count(*) AS matches, count(*) FILTER (status = 'finished') AS finished,
       len(list_distinct(flatten(list(ids_1 || ids_2)))) AS players,
       min(played_on) AS first_day, max(played_on) AS last_day,
       list_sort(list_distinct(coalesce(
           arg_max(if(winner = 'team_1', ids_1, ids_2), id) FILTER (round = 1 AND winner IN ('team_1', 'team_2')), []
       ))) AS champion_ids
FROM listed GROUP BY tournament
