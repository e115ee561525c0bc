-- uses: scored_points
SELECT match_id, set_number, game_number, point_number, created_at, leader,
       [value_1, value_2][leader] AS leader_value, [value_2, value_1][leader] AS other_value,
       [sets_1, sets_2][leader] AS leader_sets, is_set_point,
       is_set_point AND leader_sets >= 1 AS wins_best_of_three, is_set_point AND leader_sets >= 2 AS wins_best_of_five
FROM scored_points WHERE is_game_point
