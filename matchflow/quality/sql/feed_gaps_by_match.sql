-- uses: entries
WITH compared AS (
    SELECT *,
           lag(point_score_start) OVER (PARTITION BY match_id, set_number, game_number ORDER BY point_number) AS before
    FROM entries
), sets AS (
    SELECT match_id, set_number, count(*) AS n, count(*) FILTER (point_score_start = before) AS repeated,
           count(*) FILTER (value_1 IS NULL OR value_2 IS NULL) AS unreadable,
           coalesce(max(game_number) FILTER (game_number > 0), 0) - count(DISTINCT game_number) FILTER (game_number > 0)
               AS missing
    FROM compared GROUP BY ALL
)
SELECT match_id, sum(n)::BIGINT AS entries, sum(repeated)::BIGINT AS repeated_entries,
       sum(unreadable)::BIGINT AS unreadable_entries, sum(missing)::BIGINT AS missing_games,
       coalesce(max(set_number) FILTER (set_number > 0), 0) - count(*) FILTER (set_number > 0) AS missing_sets
FROM sets GROUP BY ALL
