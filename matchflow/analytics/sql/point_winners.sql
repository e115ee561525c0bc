-- uses: rallies
SELECT match_id, set_number, game_number, point_number, rally_number, value_1, value_2, winner FROM rallies
