-- uses: current_documents
WITH RECURSIVE seats AS (
    SELECT id, unnest([p.id FOR p IN list_concat(players.team_1, players.team_2) IF p.id IS NOT NULL]) AS player_id
    FROM current_documents
), links AS (
    SELECT DISTINCT a.player_id, b.player_id AS other FROM seats a JOIN seats b USING (id)
), reach AS (
    SELECT player_id, player_id AS origin FROM seats
    UNION
    SELECT other, origin FROM reach JOIN links USING (player_id) WHERE origin < other
)
SELECT player_id, circuit_id, count(*) OVER (PARTITION BY circuit_id) AS circuit_size
FROM (SELECT player_id, min(origin) AS circuit_id FROM reach GROUP BY ALL)
