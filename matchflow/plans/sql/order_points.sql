SELECT seq, row_number() OVER (PARTITION BY match_id ORDER BY seq) AS match_seq, * EXCLUDE (seq)
FROM (
    SELECT row_number() OVER (ORDER BY match_id, set_number, game_number, point_number, created_at) AS seq, *
    FROM bronze_points
)
