-- uses: appearances
SELECT player, count(*) AS matches, count(*) FILTER (won) AS wins, avg(won::INT) AS win_rate,
       count(*) FILTER (won AND round_name = 'Finals') AS titles, count(DISTINCT partner) AS partners,
       count(*) FILTER (on_backhand) AS backhand_matches, sum(duration_minutes) AS minutes
FROM appearances WHERE won IS NOT NULL GROUP BY ALL
