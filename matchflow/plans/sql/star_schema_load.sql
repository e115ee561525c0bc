-- uses: current_documents, player_history
WITH teams AS (
    SELECT *, [p.id FOR p IN if(team = 1, players.team_1, players.team_2)] AS ids
    FROM current_documents, (VALUES (1), (2)) AS both_teams(team)
), seats AS (
    SELECT id AS match_id, team, generate_subscripts(ids, 1)::INT AS position, unnest(ids) AS player_id,
           CASE WHEN winner IN ('team_1', 'team_2') THEN winner = 'team_' || team END AS won,
           played_on, connections.tournament,
           CASE WHEN len(ids) = 2 AND ids[1] <> ids[2] THEN list_min(ids) END AS pair_low,
           CASE WHEN len(ids) = 2 AND ids[1] <> ids[2] THEN list_max(ids) END AS pair_high
    FROM teams
)
SELECT seats.*, version, name, side
FROM seats LEFT JOIN player_history h
    ON h.player_id = seats.player_id AND valid_from <= played_on AND played_on < coalesce(valid_to, 'infinity')
