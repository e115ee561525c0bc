SELECT id AS match_id, count(*) AS match_rows, count(DISTINCT created_at) AS loads,
       (SELECT count(*) FROM bronze_points p WHERE p.match_id = id) AS point_rows
FROM bronze_matches GROUP BY id
