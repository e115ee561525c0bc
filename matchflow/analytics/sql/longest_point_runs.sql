-- uses: rallies
WITH islands AS (
    SELECT *, rally_number - row_number() OVER (PARTITION BY match_id, winner ORDER BY rally_number) AS island
    FROM rallies WHERE winner IS NOT NULL
), runs AS (
    SELECT match_id, winner AS team, island, count(*) AS length, min(rally_number) AS start FROM islands GROUP BY ALL
)
SELECT match_id, team, sum(length)::BIGINT AS rallies_won, max(length) AS longest_run,
       first(start ORDER BY length DESC, start) AS start_rally
FROM runs GROUP BY ALL
