SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS point_rows, count(DISTINCT match_id) AS matches,
       count(*) - count(point_score_start) AS null_point_scores,
       count(*) FILTER (NOT regexp_full_match(
           coalesce(game_score_start, ''), '[[:space:]]*\d+[[:space:]]*-[[:space:]]*\d+[[:space:]]*'
       )) AS bad_game_scores
FROM bronze_points GROUP BY ALL
