-- uses: current_matches, set_results
WITH counted AS (
    SELECT id, m.winner AS reported_winner, (count(*) FILTER (s.winner = 1))::INT AS sets_1,
           (count(*) FILTER (s.winner = 2))::INT AS sets_2
    FROM current_matches m LEFT JOIN set_results s ON match_id = id GROUP BY ALL
)
SELECT *, CASE WHEN sets_1 >= 2 AND sets_1 > sets_2 THEN 'team_1' WHEN sets_2 >= 2 AND sets_2 > sets_1 THEN 'team_2' END
           AS derived_winner,
       CASE WHEN derived_winner IS NULL THEN 'unknown' WHEN derived_winner = reported_winner THEN 'agrees'
            WHEN reported_winner IN ('team_1', 'team_2') THEN 'conflicts' ELSE 'recovered' END AS verdict
FROM counted
