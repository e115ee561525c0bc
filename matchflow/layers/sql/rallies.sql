-- The readable entries that differ from the one before, with the winner that the next one implies.
-- uses: entries
WITH changed AS (
    SELECT * FROM entries
    WHERE value_1 IS NOT NULL AND value_2 IS NOT NULL
    QUALIFY [value_1, value_2] IS DISTINCT FROM
        lag([value_1, value_2]) OVER (PARTITION BY match_id, set_number, game_number ORDER BY point_number)
), followed AS (
    SELECT *, lead([value_1, value_2]) OVER in_game AS next, (row_number() OVER in_match)::INT AS rally_number
    FROM changed
    WINDOW in_game AS (PARTITION BY match_id, set_number, game_number ORDER BY point_number),
           in_match AS (PARTITION BY match_id ORDER BY set_number, game_number, point_number)
)
SELECT *, CASE WHEN next IS NULL THEN CASE WHEN is_game_point THEN leader END
               WHEN next = [value_1::BIGINT + 1, value_2] THEN 1
               WHEN next = [value_1, value_2::BIGINT + 1] THEN 2
               WHEN NOT is_tiebreak AND next = [3, 3] AND [value_1, value_2] = [3, 4] THEN 1
               WHEN NOT is_tiebreak AND next = [3, 3] AND [value_1, value_2] = [4, 3] THEN 2 END AS winner
FROM followed
