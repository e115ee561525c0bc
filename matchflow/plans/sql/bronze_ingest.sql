-- uses: landed_matches, landed_sheets
SELECT * EXCLUDE (file_id, position), TIMESTAMP '2025-01-01' AS created_at,
       (SELECT count(*) FROM landed_sheets WHERE match_id = id) AS point_count
FROM landed_matches
