-- uses: current_matches, entries
SELECT id, played_at, category, round_name, winner, duration_minutes, count(match_id) AS entries,
       count(DISTINCT set_number) AS set_count,
       count(DISTINCT (set_number, game_number)) FILTER (match_id IS NOT NULL) AS game_count,
       count(*) FILTER (is_tiebreak) AS tiebreak_points, count(*) FILTER (is_deuce) AS deuce_points,
       count(*) FILTER (is_game_point) AS game_points, count(*) FILTER (is_set_point) AS set_points,
       count(*) FILTER (is_match_point) AS match_points
FROM current_matches LEFT JOIN entries ON match_id = id GROUP BY ALL
