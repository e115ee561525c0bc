-- uses: scored_points
SELECT match_id, set_number, game_number, point_number, TIMESTAMP '2025-01-01' AS created_at,
       sets_1 AS set_score_team_1, sets_2 AS set_score_team_2,
       games_1 AS game_score_team_1, games_2 AS game_score_team_2,
       call_1 AS point_score_team_1, call_2 AS point_score_team_2,
       is_tiebreak, is_deuce, is_game_point, is_set_point, is_match_point
FROM scored_points
