-- The newest scored row at each point position.
-- uses: scored_points
SELECT * FROM scored_points
QUALIFY row_number() OVER (PARTITION BY match_id, set_number, game_number, point_number ORDER BY created_at DESC) = 1
