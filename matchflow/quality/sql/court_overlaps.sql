-- uses: current_documents
WITH bookings AS (
    SELECT id, connections.tournament, court, duration_minutes AS length,
           epoch(played_on + TRY_CAST(started_time AS TIME)) / 60 AS start
    FROM current_documents
    WHERE regexp_full_match(started_time, '([01]\d|2[0-3]):[0-5]\d') AND duration_minutes > 0 AND played_on IS NOT NULL
)
SELECT a.id AS id_a, b.id AS id_b, tournament, court,
       least(a.length, b.start - a.start + b.length) - greatest(0, b.start - a.start) AS overlap_minutes
FROM bookings a JOIN bookings b USING (tournament, court)
WHERE a.id < b.id AND overlap_minutes > 0
