-- The delivered points as input to the scoring rules: one sheet per document, in array order.
-- uses: delivered_points
SELECT *, doc_seq AS sheet, [set_index, game_index] AS arrival
FROM delivered_points WHERE set_number IS NOT NULL AND game_number IS NOT NULL
