-- uses: stored_matches
SELECT id, played_at, category, round_name, team_1_backhand, team_1_drive, team_2_backhand, team_2_drive,
       score, winner, TIMESTAMP '2025-01-01' AS created_at, duration_minutes
FROM stored_matches
