-- uses: current_matches
WITH quartiles AS (
    SELECT category, sorted[ceil(len(sorted) / 4)::INT] AS q1, sorted[ceil(3 * len(sorted) / 4)::INT] AS q3
    FROM (
        SELECT category, list(duration_minutes ORDER BY duration_minutes) AS sorted
        FROM current_matches WHERE duration_minutes IS NOT NULL GROUP BY ALL
    )
)
SELECT id, category, duration_minutes, q1, q3, if(duration_minutes < q1, 'short', 'long') AS direction
FROM current_matches JOIN quartiles USING (category)
WHERE duration_minutes NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
