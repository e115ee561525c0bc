-- Each row of the input named sheets with its scores, leader and five flags.
-- uses: decided_sets
WITH parts AS (
    SELECT *,
           CASE WHEN regexp_full_match(game_score_start, '[[:space:]]*\d+[[:space:]]*-[[:space:]]*\d+[[:space:]]*')
                THEN [TRY_CAST(f AS INT) FOR f IN string_split(game_score_start, '-')] END AS games,
           regexp_split_to_array(point_score_start, '[:-]') AS sides
    FROM sheets
), calls AS (
    SELECT *, coalesce(games[1] = 6 AND games[2] = 6, false) AS is_tiebreak,
           CASE WHEN len(sides) = 2 AND sides[1] <> '' AND sides[2] <> ''
                THEN [nullif(nullif(regexp_replace(f, '^[[:space:]]+|[[:space:]]+$', '', 'g'), ''), 'nan')
                      FOR f IN sides] END AS calls
    FROM parts
), valued AS (
    SELECT *, [CASE WHEN NOT is_tiebreak THEN (list_position(['0', '15', '30', '40', 'A'], c) - 1)::INT
                    WHEN regexp_full_match(c, '\d+') THEN TRY_CAST(c AS INT) END FOR c IN calls] AS v
    FROM calls
), led AS (
    SELECT valued.*, sets_1, sets_2, CASE WHEN v[1] > v[2] THEN 1 WHEN v[2] > v[1] THEN 2 END AS leader
    FROM valued JOIN decided_sets d ON d.sheet = valued.sheet AND d.set_number IS NOT DISTINCT FROM valued.set_number
)
SELECT * EXCLUDE (games, sides, calls, v),
       games[1] AS games_1, games[2] AS games_2, calls[1] AS call_1, calls[2] AS call_2,
       v[1] AS value_1, v[2] AS value_2,
       coalesce((call_1 = '40' AND call_2 = '40') OR (is_tiebreak AND call_1 = call_2 AND v[1] >= 6), false)
           AS is_deuce,
       coalesce(v[leader] >= if(is_tiebreak, 6, 3), false) AS is_game_point,
       coalesce(is_game_point AND (games[leader]::BIGINT + 1 = 7 OR (
           games[leader]::BIGINT + 1 >= 6 AND games[leader]::BIGINT + 1 - games[3 - leader] >= 2
       )), false) AS is_set_point,
       coalesce(is_set_point AND [sets_1, sets_2][leader] >= 1, false) AS is_match_point
FROM led
