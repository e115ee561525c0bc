-- uses: appearances
SELECT category, month,
       (row_number() OVER (PARTITION BY category, month ORDER BY wins DESC, losses, player))::INT AS place,
       player, wins, losses
FROM (
    SELECT category, strftime(played_on, '%Y-%m') AS month, player,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses
    FROM appearances WHERE won IS NOT NULL AND played_on IS NOT NULL AND category IS NOT NULL GROUP BY ALL
)
QUALIFY place <= 10
