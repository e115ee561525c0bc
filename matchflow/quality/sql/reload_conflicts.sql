SELECT match_id, set_number, game_number, point_number, count(*) AS copies,
       first(game_score_start ORDER BY created_at) AS first_game_score,
       first(point_score_start ORDER BY created_at) AS first_point_score,
       last(game_score_start ORDER BY created_at) AS newest_game_score,
       last(point_score_start ORDER BY created_at) AS newest_point_score
FROM bronze_points GROUP BY ALL HAVING count(DISTINCT [game_score_start, point_score_start]) > 1
