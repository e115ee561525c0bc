-- uses: current_documents
SELECT category, played_at, count(*) AS match_count, count(*) FILTER (status = 'live') AS live_count,
       count(*) FILTER (status = 'finished') AS finished_count, avg(duration_minutes) AS avg_duration_minutes
FROM current_documents WHERE category IS NOT NULL AND played_at IS NOT NULL GROUP BY ALL
