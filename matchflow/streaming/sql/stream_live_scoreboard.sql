-- uses: delivered_points
SELECT match_id, doc_seq, fetched_at, count(*) OVER (PARTITION BY doc_seq) AS entries, set_number, game_number,
       game_score_start AS game_score, point_score_start AS point_score
FROM delivered_points
QUALIFY row_number() OVER (
    PARTITION BY match_id ORDER BY fetched_at DESC, doc_seq DESC, set_index DESC, game_index DESC, point_number DESC
) = 1
