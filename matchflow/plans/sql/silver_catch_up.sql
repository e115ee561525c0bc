-- uses: scored_points
SELECT match_id, count(*) AS point_count, count(*) FILTER (is_game_point) AS game_points,
       count(*) FILTER (is_set_point) AS set_points, count(*) FILTER (is_match_point) AS match_points,
       max(created_at) >= '2024-07-01' AS rebuilt
FROM scored_points GROUP BY ALL
