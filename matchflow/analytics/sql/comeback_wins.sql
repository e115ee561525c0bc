-- uses: entries, current_matches
SELECT * FROM (
    SELECT id, played_at, winner,
           EXISTS (FROM decided_sets s WHERE s.match_id = m.id AND set_number = 1 AND s.winner = 3 - winning_team)
               AS lost_first_set,
           (SELECT count(*) FROM entries WHERE match_id = m.id AND is_match_point AND leader = 3 - winning_team)
               AS match_points_faced
    FROM current_matches m WHERE winning_team IS NOT NULL
)
WHERE lost_first_set OR match_points_faced > 0
