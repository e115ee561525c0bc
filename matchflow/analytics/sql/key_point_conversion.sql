-- uses: appearances, rallies
WITH key_points AS (
    SELECT match_id, leader, winner AS taker, unnest(['game', 'set', 'match']) AS kind,
           unnest([is_game_point, is_set_point, is_match_point]) AS applies
    FROM rallies WHERE winner IS NOT NULL
)
SELECT player, kind, count(*) FILTER (leader = team) AS held,
       count(*) FILTER (leader = team AND taker = team) AS converted,
       count(*) FILTER (leader <> team) AS faced, count(*) FILTER (leader <> team AND taker = team) AS saved,
       converted / nullif(held, 0) AS conversion_rate
FROM appearances JOIN key_points ON match_id = id WHERE applies GROUP BY player, kind
