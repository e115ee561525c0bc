-- uses: landed_matches, text_readings, landed_sheets as sheets, scored_rows
SELECT m.* EXCLUDE (file_id, position, duration), minutes AS duration_minutes,
       (SELECT count(*) FROM scored_rows WHERE match_id = id) AS point_count,
       (SELECT count(*) FROM scored_rows WHERE match_id = id AND is_match_point) AS match_point_count
FROM landed_matches m LEFT JOIN text_readings ON text = duration
QUALIFY row_number() OVER (PARTITION BY id ORDER BY file_id DESC, position DESC) = 1
