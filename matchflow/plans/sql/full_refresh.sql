-- uses: landed_matches, text_readings, landed_sheets as sheets, scored_rows
WITH summary AS (
    SELECT category, played_at, count(*) AS match_count, avg(t.whole_minutes) AS avg_duration_minutes,
           (DATE '2025-01-01' - d.day)::INT AS days_since_last_match
    FROM landed_matches JOIN text_readings d ON d.text = played_at LEFT JOIN text_readings t ON t.text = duration
    WHERE category IS NOT NULL GROUP BY ALL
)
SELECT summary.*, count(match_id) AS point_count, count(*) FILTER (is_match_point) AS match_point_count
FROM summary
JOIN (SELECT DISTINCT category, played_at, id FROM landed_matches) USING (category, played_at)
LEFT JOIN scored_rows ON match_id = id
GROUP BY ALL
