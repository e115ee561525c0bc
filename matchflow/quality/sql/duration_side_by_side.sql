-- uses: stored_matches
SELECT duration, whole_minutes AS duration_minutes, count(*) AS row_count FROM stored_matches GROUP BY ALL
