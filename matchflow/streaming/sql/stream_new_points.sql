-- uses: delivered_points
SELECT DISTINCT match_id, set_number, game_number, game_score_start, point_number, point_score_start
FROM delivered_points
