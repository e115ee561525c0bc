-- The bronze match rows with their day and minutes read.
-- uses: text_readings
SELECT m.*, d.day AS played_on, t.minutes AS duration_minutes, t.whole_minutes,
       len(list_distinct([team_1_backhand, team_1_drive, team_2_backhand, team_2_drive])) = 4 AS has_lineup,
       CASE winner WHEN 'team_1' THEN 1 WHEN 'team_2' THEN 2 END AS winning_team
FROM bronze_matches m
LEFT JOIN text_readings d ON d.text = m.played_at
LEFT JOIN text_readings t ON t.text = m.duration
