-- uses: entries
SELECT match_id, set_number, game_number, count(*) AS entries, count(*) FILTER (is_deuce) AS deuce_entries,
       count(*) FILTER (is_game_point AND leader = 1) AS game_points_1,
       count(*) FILTER (is_game_point AND leader = 2) AS game_points_2,
       last(is_tiebreak ORDER BY point_number) AS is_tiebreak,
       last(CASE WHEN is_game_point THEN leader END ORDER BY point_number) AS winner
FROM entries GROUP BY ALL
