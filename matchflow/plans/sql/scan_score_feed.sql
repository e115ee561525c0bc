-- uses: landed_documents
WITH scores AS (
    SELECT *, from_json(document -> 'sets',
        '[{"set_number": "INT", "games": [{"game_number": "INT", "game_score": "VARCHAR", "points": ["VARCHAR"]}]}]'
    ) AS sets
    FROM landed_documents WHERE feed = 'score'
)
SELECT file_id, position, set_position, id AS match_id, s.set_number, s.games
FROM (SELECT file_id, position, id, generate_subscripts(sets, 1)::INT AS set_position, unnest(sets) AS s FROM scores)
