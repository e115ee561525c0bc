-- uses: current_documents
WITH draws AS (
    SELECT id, connections.tournament, round, index, winner,
           [p.id FOR p IN coalesce(players.team_1, []) IF p.id IS NOT NULL] AS ids_1,
           [p.id FOR p IN coalesce(players.team_2, []) IF p.id IS NOT NULL] AS ids_2
    FROM current_documents WHERE connections.tournament IS NOT NULL AND round >= 1 AND index >= 0
), followed AS (
    SELECT m.*, n.id AS next_id, list_has_any(m.ids_1, n.ids_1 || n.ids_2) AS on_1,
           list_has_any(m.ids_2, n.ids_1 || n.ids_2) AS on_2
    FROM draws m
    LEFT JOIN draws n ON n.tournament = m.tournament AND 2 * n.round::BIGINT = m.round AND n.index = m.index // 2
    QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY n.id DESC) = 1
)
SELECT id, tournament, round, index, next_id,
       CASE WHEN on_1 AND NOT on_2 THEN 'team_1' WHEN on_2 AND NOT on_1 THEN 'team_2' END AS advanced,
       winner AS reported_winner,
       CASE WHEN advanced IS NULL THEN 'unknown' WHEN winner = advanced THEN 'agrees'
            WHEN winner IN ('team_1', 'team_2') THEN 'conflicts' ELSE 'recovered' END AS verdict
FROM followed
