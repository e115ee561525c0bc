-- uses: landed_matches, landed_documents, landed_sheets
WITH batches(is_first, reaches) AS (
    VALUES (true, TIMESTAMP '2024-07-01'), (false, TIMESTAMP 'infinity')
), matches AS (
    SELECT landed_matches.* EXCLUDE (file_id, position)
    FROM landed_matches JOIN match_files USING (file_id) JOIN batches ON landed_at < reaches
    QUALIFY row_number() OVER (PARTITION BY is_first, id ORDER BY file_id DESC, position DESC) = 1
), scores AS (
    SELECT id, from_json(document -> 'sets',
        '[{"set_number": "INT", "games": [{"game_number": "INT", "game_score": "VARCHAR", "points": ["VARCHAR"]}]}]'
    ) AS sets
    FROM landed_documents JOIN score_files USING (file_id) JOIN batches ON landed_at < reaches
    WHERE feed = 'score'
    QUALIFY row_number() OVER (PARTITION BY is_first, id ORDER BY file_id DESC, position DESC) = 1
), match_versions AS (
    SELECT id, count(*) = 2 AS came_early, count(DISTINCT matches) = 1 AS is_same FROM matches GROUP BY id
), same_scores AS (
    SELECT id FROM scores GROUP BY id, sets HAVING count(*) = 2
)
SELECT id, if(came_early AND is_same, TIMESTAMP '2024-07-01', TIMESTAMP '2025-01-01') AS match_written_at,
       (SELECT count(*) FROM landed_sheets WHERE match_id = id) AS point_count,
       CASE WHEN id NOT IN (SELECT match_id FROM landed_sheets) THEN NULL
            WHEN came_early AND id IN (FROM same_scores) THEN TIMESTAMP '2024-07-01'
            ELSE TIMESTAMP '2025-01-01' END AS points_written_at
FROM match_versions
