-- uses: appearances
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY played_on, id) AS n,
           n - row_number() OVER (PARTITION BY player, won ORDER BY played_on, id) AS island
    FROM appearances WHERE won IS NOT NULL AND played_on IS NOT NULL
), runs AS (
    SELECT player, won, island, count(*) FILTER (won) AS wins, min(n) AS n,
           min(played_on) FILTER (won) AS first_day, max(played_on) FILTER (won) AS last_day
    FROM numbered GROUP BY player, won, island
)
SELECT player, max(wins) AS longest_streak, first(first_day ORDER BY wins DESC, n) AS streak_start,
       first(last_day ORDER BY wins DESC, n) AS streak_end, last(wins ORDER BY n) AS current_streak
FROM runs GROUP BY ALL
