-- uses: delivered_points
WITH newest AS (
    SELECT id, doc_seq, fetched_at FROM score_docs WHERE sets IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_seq DESC) = 1
), applying AS (
    SELECT * FROM newest WHERE NOT EXISTS (FROM bronze_points WHERE match_id = id AND created_at >= fetched_at)
)
SELECT * FROM bronze_points WHERE match_id NOT IN (SELECT id FROM applying)
UNION ALL
SELECT * EXCLUDE (doc_seq, set_index, game_index) FROM delivered_points WHERE doc_seq IN (SELECT doc_seq FROM applying)
