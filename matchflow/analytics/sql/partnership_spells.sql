-- uses: appearances
WITH changes AS (
    SELECT *, partner IS DISTINCT FROM lag(partner) OVER (PARTITION BY player ORDER BY played_on, id) AS is_new
    FROM appearances WHERE won IS NOT NULL AND played_on IS NOT NULL
), spells AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY player ORDER BY played_on, id))::INT AS spell FROM changes
)
SELECT player, spell, partner, min(played_on) AS first_day, max(played_on) AS last_day,
       count(*) AS matches, count(*) FILTER (won) AS wins
FROM spells GROUP BY ALL
