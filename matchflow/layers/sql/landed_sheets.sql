-- The points of landed files as input to the scoring rules: each match's last score document.
-- uses: landed_documents
WITH last_scores AS (
    SELECT id, from_json(document -> 'sets',
        '[{"set_number": "INT", "games": [{"game_number": "INT", "game_score": "VARCHAR", "points": ["VARCHAR"]}]}]'
    ) AS sets
    FROM landed_documents
    WHERE feed = 'score' AND id IN (SELECT id FROM landed_documents WHERE feed = 'match')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, position DESC) = 1
)
SELECT id AS match_id, set_number, g.game_number, g.game_score AS game_score_start,
       generate_subscripts(g.points, 1)::INT AS point_number, unnest(g.points) AS point_score_start,
       id AS sheet, 0 AS arrival
FROM (SELECT id, s.set_number, unnest(s.games) AS g FROM (SELECT id, unnest(sets) AS s FROM last_scores))
