-- uses: current_documents
WITH seats AS (
    SELECT id, played_on, winner, unnest([p.id FOR p IN players.team_1 || players.team_2]) AS player_id,
           unnest([1, 2, 3, 4]) AS seat
    FROM current_documents
    WHERE winner IN ('team_1', 'team_2') AND played_on IS NOT NULL
        AND len(players.team_1) = 2 AND len(players.team_2) = 2
), known AS (
    SELECT seats.*, p.ranking.points
    FROM seats LEFT JOIN player_docs p ON p.id = player_id AND p.ranking.points IS NOT NULL AND p.fetched_at < played_on
    QUALIFY row_number() OVER (PARTITION BY seats.id, seat ORDER BY p.fetched_at DESC, p.doc_seq DESC) = 1
)
SELECT id, played_on, winner, p[1] + p[2] AS team_1_points, p[3] + p[4] AS team_2_points,
       if(winner = 'team_1', team_1_points < team_2_points, team_2_points < team_1_points) AS is_upset
FROM (SELECT id, played_on, winner, list(points ORDER BY seat) AS p FROM known GROUP BY ALL)
