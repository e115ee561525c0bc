-- uses: rallies
SELECT (row_number() OVER (ORDER BY deuces DESC, games.rallies DESC, match_id, set_number, game_number))::INT AS rank, *
FROM (
    SELECT match_id, set_number, game_number, count(*) FILTER (is_deuce) AS deuces, count(*) AS rallies
    FROM rallies GROUP BY ALL
) games
WHERE deuces > 0 QUALIFY rank <= 100
