-- uses: delivered_points
SELECT * FROM bronze_points
UNION ALL BY NAME
SELECT * EXCLUDE (set_index, game_index) FROM delivered_points
