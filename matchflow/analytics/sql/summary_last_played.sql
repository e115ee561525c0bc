-- uses: stored_matches
SELECT if(grouping(played_at) = 0, 'category_day', 'category') AS grouped_by, category, played_at,
       count(*) AS match_count, avg(whole_minutes) AS avg_duration_minutes, max(played_on) AS last_played_at,
       (DATE '2025-01-01' - max(played_on))::INT AS days_since_last_match
FROM stored_matches WHERE category IS NOT NULL
GROUP BY GROUPING SETS ((category, played_at), (category))
HAVING played_at IS NOT NULL OR grouping(played_at) = 1
