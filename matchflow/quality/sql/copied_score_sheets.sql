-- uses: entries
WITH records AS (
    SELECT match_id, count(*) AS n,
           list((set_number, game_number, point_number, game_score_start, point_score_start)
                ORDER BY set_number, game_number, point_number) AS record
    FROM entries GROUP BY match_id HAVING n >= 48
)
SELECT match_id, min(match_id) OVER same AS first_match_id, count(*) OVER same AS group_size, n AS entries
FROM records WINDOW same AS (PARTITION BY record) QUALIFY group_size > 1
