-- The bronze points as input to the scoring rules: one sheet per match, later loads last.
SELECT *, match_id AS sheet, created_at AS arrival FROM bronze_points
