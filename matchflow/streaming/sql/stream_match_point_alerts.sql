-- uses: snapshot_sheets as sheets, scored_rows
SELECT DISTINCT match_id, set_number, game_number, point_number, leader AS team FROM scored_rows WHERE is_match_point
