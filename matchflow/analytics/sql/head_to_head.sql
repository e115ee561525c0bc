-- uses: appearances
SELECT a.player AS a_first, a.partner AS a_second, b.player AS b_first, b.partner AS b_second, count(*) AS meetings,
       count(*) FILTER (a.won) AS a_wins, count(*) FILTER (b.won) AS b_wins, max(a.played_on) AS last_met
FROM appearances a JOIN appearances b ON a.id = b.id AND a.won <> b.won
WHERE a.player < a.partner AND b.player < b.partner AND a.player < b.player
GROUP BY ALL
