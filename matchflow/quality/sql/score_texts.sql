-- Each distinct pair of score texts as a sheet of one row.
SELECT game_score_start, point_score_start, count(*) AS row_count,
       row_number() OVER (ORDER BY game_score_start, point_score_start) AS sheet,
       0 AS match_id, 1 AS set_number, 1 AS game_number, 1 AS point_number, 0 AS arrival
FROM bronze_points GROUP BY game_score_start, point_score_start
