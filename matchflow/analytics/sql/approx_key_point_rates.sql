-- uses: scored_points
SELECT count(*) AS point_count, 100 * avg(is_deuce::INT) AS pct_deuce, 100 * avg(is_tiebreak::INT) AS pct_tiebreak,
       100 * avg(is_game_point::INT) AS pct_game_point, 100 * avg(is_set_point::INT) AS pct_set_point,
       100 * avg(is_match_point::INT) AS pct_match_point
FROM scored_points
