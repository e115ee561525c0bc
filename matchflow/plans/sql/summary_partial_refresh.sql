-- uses: current_matches
WITH earlier AS (
    SELECT * FROM bronze_matches WHERE created_at < '2024-07-01'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
)
SELECT category, played_at, count(*) AS match_count, avg(duration_minutes) AS avg_duration_minutes,
       (SELECT count(*) FROM earlier e WHERE e.category = m.category AND e.played_at = m.played_at)
           AS previous_match_count
FROM current_matches m WHERE category IS NOT NULL AND played_at IS NOT NULL GROUP BY category, played_at
