-- uses: stored_sheets as sheets, decided_sets
SELECT match_id, set_number, games[1] AS games_1, games[2] AS games_2, points[1] AS points_1, points[2] AS points_2,
       winner, sets_1 AS sets_before_1, sets_2 AS sets_before_2,
       sets_1 + (winner = 1)::INT AS sets_after_1, sets_2 + (winner = 2)::INT AS sets_after_2
FROM decided_sets
