-- uses: appearances
SELECT player, id AS match_id, played_on, won,
       avg(won::INT) OVER (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS form,
       (played_on - lag(played_on) OVER career)::INT AS rest_days,
       count(*) OVER (PARTITION BY player ORDER BY played_on
                      RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS matches_last_28_days
FROM appearances WHERE won IS NOT NULL AND played_on IS NOT NULL
WINDOW career AS (PARTITION BY player ORDER BY played_on, id)
