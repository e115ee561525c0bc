-- uses: entries, current_matches
SELECT sets_1, sets_2, games_1, games_2, value_1, value_2, count(DISTINCT id) AS matches,
       count(DISTINCT id) FILTER (winning_team = 1) AS team_1_wins, team_1_wins / matches AS win_rate
FROM entries JOIN current_matches ON id = match_id
WHERE winning_team IS NOT NULL AND list_count([games_1, games_2, value_1, value_2]) = 4
GROUP BY sets_1, sets_2, games_1, games_2, value_1, value_2
