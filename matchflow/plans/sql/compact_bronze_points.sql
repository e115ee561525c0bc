SELECT *, count(*) OVER place AS copies FROM bronze_points
WINDOW place AS (PARTITION BY match_id, set_number, game_number, point_number)
QUALIFY row_number() OVER (place ORDER BY created_at DESC) = 1
