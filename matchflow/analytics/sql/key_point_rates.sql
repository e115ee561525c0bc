-- uses: scored_points, current_matches
SELECT ['round', 'category', 'all'][1 + grouping(category) + grouping(round_name)] AS level, category, round_name,
       count(*) AS point_count, count(DISTINCT match_id) AS matches,
       avg(is_tiebreak::INT) AS share_tiebreak, avg(is_deuce::INT) AS share_deuce,
       avg(is_game_point::INT) AS share_game_point, avg(is_set_point::INT) AS share_set_point,
       avg(is_match_point::INT) AS share_match_point
FROM scored_points LEFT JOIN current_matches ON id = match_id
GROUP BY ROLLUP (category, round_name) HAVING count(*) > 0
