-- uses: stored_matches, scored_points
WITH runs(run_time, reaches) AS (
    VALUES (TIMESTAMP '2024-12-01', TIMESTAMP '2024-12-01'), (TIMESTAMP '2024-12-31', TIMESTAMP '2024-12-31'),
           (TIMESTAMP '2025-01-01', TIMESTAMP 'infinity')
), matches AS (
    SELECT id AS match_id, count(*) AS match_rows, sum(duration_minutes) AS minutes, max(created_at) AS newest
    FROM stored_matches GROUP BY ALL
), points AS (
    SELECT match_id, count(*) AS point_rows, count(*) FILTER (is_game_point) AS game_points,
           count(*) FILTER (is_set_point) AS set_points, count(*) FILTER (is_match_point) AS match_points,
           max(created_at) AS newest
    FROM scored_points GROUP BY ALL
)
SELECT match_id, coalesce(match_rows, 0) AS match_rows, minutes,
       (SELECT min(run_time) FROM runs WHERE reaches > matches.newest) AS match_refined_at,
       coalesce(point_rows, 0) AS point_rows, coalesce(game_points, 0) AS game_points,
       coalesce(set_points, 0) AS set_points, coalesce(match_points, 0) AS match_points,
       (SELECT min(run_time) FROM runs WHERE reaches > points.newest) AS points_refined_at
FROM matches FULL JOIN points USING (match_id)
