-- uses: landed_matches, landed_sheets
WITH yesterday AS (
    SELECT id FROM landed_matches WHERE played_at = '2024-12-31'
), stored (match_id, is_match, is_added) AS (
    SELECT id, true, false FROM bronze_matches
    UNION ALL SELECT match_id, false, false FROM bronze_points
    UNION ALL SELECT id, true, true FROM yesterday
    UNION ALL SELECT match_id, false, true FROM landed_sheets WHERE match_id IN (FROM yesterday)
)
SELECT match_id, count(*) FILTER (is_match) AS match_rows, count(*) FILTER (NOT is_match) AS point_rows,
       count(*) FILTER (is_match AND is_added) AS added_match_rows,
       count(*) FILTER (NOT is_match AND is_added) AS added_point_rows
FROM stored GROUP BY ALL
