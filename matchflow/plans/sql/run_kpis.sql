-- Rounding happens in tenths, where a tie is a half and so exact in binary.
-- uses: scored_points
SELECT (SELECT count(*) FROM bronze_matches) AS match_count, count(*) AS point_count,
       round_even(count(*) / 100, 0) / 10 AS points_thousands,
       round_even(1000 * sum(is_deuce::INT) / count(*), 0) / 10 AS pct_deuce,
       round_even(1000 * sum(is_tiebreak::INT) / count(*), 0) / 10 AS pct_tiebreak,
       round_even(1000 * sum(is_game_point::INT) / count(*), 0) / 10 AS pct_game_point,
       round_even(1000 * sum(is_set_point::INT) / count(*), 0) / 10 AS pct_set_point,
       round_even(1000 * sum(is_match_point::INT) / count(*), 0) / 10 AS pct_match_point
FROM scored_points
