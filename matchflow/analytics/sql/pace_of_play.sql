-- uses: current_matches
SELECT category, strftime(played_on, '%Y-%m') AS month, count(*) AS matches, sum(game_count)::BIGINT AS games,
       sum(duration_minutes) AS minutes, sum(duration_minutes) / sum(game_count) AS minutes_per_game
FROM current_matches
JOIN (SELECT match_id AS id, count(DISTINCT (set_number, game_number)) AS game_count FROM bronze_points GROUP BY ALL)
    USING (id)
WHERE category IS NOT NULL AND played_on IS NOT NULL AND duration_minutes > 0
GROUP BY ALL
