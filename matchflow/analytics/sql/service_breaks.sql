-- uses: rallies, game_results
WITH set_lengths AS (
    SELECT match_id, set_number, max(game_number) AS games FROM bronze_points GROUP BY ALL
), turns AS (
    SELECT g.*, (game_number + (SELECT coalesce(sum(games), 0) FROM set_lengths s
                                WHERE s.match_id = g.match_id AND s.set_number < g.set_number)) % 2 <> 0 AS is_odd
    FROM game_results g
), decided AS (
    SELECT r.*, is_odd FROM rallies r JOIN turns USING (match_id, set_number, game_number)
    WHERE r.winner IS NOT NULL AND NOT r.is_tiebreak
), teams AS (
    SELECT match_id, team, (team = 1) = (2 * count_if((winner = 1) = is_odd) >= count(*)) AS serves_first
    FROM decided, (VALUES (1), (2)) AS both_teams(team) GROUP BY match_id, team
), served AS (
    SELECT t.match_id, team, serves_first, count(winner) AS serve_rallies,
           count(*) FILTER (winner = team) AS serve_rallies_won,
           count(*) FILTER (is_game_point AND leader <> team) AS break_points,
           count(*) FILTER (is_game_point AND leader <> team AND winner = team) AS break_points_saved
    FROM teams t LEFT JOIN decided d ON d.match_id = t.match_id AND is_odd = serves_first GROUP BY ALL
)
SELECT s.*, count(winner) AS service_games, count(*) FILTER (winner = team) AS holds
FROM served s LEFT JOIN turns g ON g.match_id = s.match_id AND is_odd = serves_first AND NOT is_tiebreak GROUP BY ALL
