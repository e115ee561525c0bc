-- uses: stored_matches
SELECT id, played_at, category, winner, duration_minutes,
       if(in_window, TIMESTAMP '2025-01-01', TIMESTAMP '2024-07-01') AS created_at
FROM (SELECT *, played_on BETWEEN '2024-05-01' AND '2024-08-31' AS in_window FROM stored_matches) m
WHERE in_window OR m.created_at < '2024-07-01'
