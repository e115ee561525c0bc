-- uses: stored_matches, scored_points
SELECT unnest(['repeated_match', 'bad_date', 'bad_duration', 'bad_lineup']) AS check_name, count(*) AS checked_rows,
       unnest([count(*) - count(DISTINCT id), count(*) - count(played_on), count(duration) - count(duration_minutes),
               count(*) FILTER (NOT has_lineup)]) AS failed_rows
FROM stored_matches
UNION ALL
SELECT unnest(['repeated_point', 'orphan_point', 'bad_game_score', 'bad_point_score']), count(*),
       unnest([count(*) - count(DISTINCT (match_id, set_number, game_number, point_number)),
               count(*) FILTER (match_id NOT IN (SELECT id FROM bronze_matches)),
               count(*) FILTER (NOT regexp_full_match(
                   coalesce(game_score_start, ''), '[[:space:]]*\d+[[:space:]]*-[[:space:]]*\d+[[:space:]]*')),
               count(*) FILTER (call_1 IS NULL OR call_2 IS NULL)])
FROM scored_points
