-- Each set of the input named sheets: its last standing, its winner, and the sets won before it.
WITH last_rows AS (
    SELECT sheet, match_id, set_number,
           [CASE WHEN regexp_full_match(f, '[[:space:]]*\d+[[:space:]]*') THEN TRY_CAST(f AS INT) END
            FOR f IN string_split(game_score_start, '-')] AS games,
           [CASE WHEN regexp_full_match(f, '[[:space:]]*\d+[[:space:]]*') THEN TRY_CAST(f AS INT) END
            FOR f IN regexp_split_to_array(point_score_start, '[:-]')] AS points
    FROM (
        SELECT * FROM sheets
        QUALIFY row_number() OVER (
            PARTITION BY sheet, set_number
            ORDER BY game_number DESC, point_number DESC, arrival DESC, game_score_start DESC, point_score_start DESC
        ) = 1
    )
), winners AS (
    SELECT *, CASE WHEN games[1] IS NULL OR games[2] IS NULL THEN 0
                   WHEN games[1] > games[2] THEN 1 WHEN games[2] > games[1] THEN 2
                   WHEN points[1] > points[2] THEN 1 WHEN points[2] > points[1] THEN 2 ELSE 0 END AS winner
    FROM last_rows
)
SELECT w.*, (count(*) FILTER (earlier.winner = 1))::INT AS sets_1, (count(*) FILTER (earlier.winner = 2))::INT AS sets_2
FROM winners w LEFT JOIN winners earlier ON earlier.sheet = w.sheet AND earlier.set_number < w.set_number
GROUP BY ALL
