-- uses: current_matches
WITH fixtures AS (
    SELECT id, played_on, [lower(regexp_replace(n, '^[[:space:]]+|[[:space:]]+$', '', 'g'))
                           FOR n IN [team_1_backhand, team_1_drive, team_2_backhand, team_2_drive]] AS names
    FROM current_matches
)
SELECT id, min(id) OVER same AS kept_id, count(*) OVER same AS group_size
FROM fixtures WHERE played_on IS NOT NULL AND list_count(names) = 4
WINDOW same AS (PARTITION BY played_on, list_sort([list_sort(names[1:2]), list_sort(names[3:4])]))
QUALIFY group_size > 1
