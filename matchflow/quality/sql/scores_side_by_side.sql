-- uses: score_texts as sheets, scored_rows
SELECT game_score_start, point_score_start, row_count, games_1, games_2, call_1, call_2, is_tiebreak,
       value_1, value_2, leader, is_deuce, is_game_point, is_set_point, winner AS set_winner
FROM scored_rows JOIN decided_sets USING (sheet)
