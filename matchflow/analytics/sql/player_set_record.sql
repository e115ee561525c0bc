-- uses: appearances, set_results
WITH played AS (
    SELECT player, s.winner = team AS took, games_1 = 6 AND games_2 = 6 AS tiebreak,
           sets_before_1 = 1 AND sets_before_2 = 1 AS decider
    FROM appearances JOIN set_results s ON match_id = id WHERE s.winner > 0
)
SELECT player, count(*) AS sets_played, count(*) FILTER (took) AS sets_won,
       count(*) FILTER (tiebreak) AS tiebreaks_played, count(*) FILTER (tiebreak AND took) AS tiebreaks_won,
       count(*) FILTER (decider) AS deciders_played, count(*) FILTER (decider AND took) AS deciders_won
FROM played GROUP BY ALL
