-- One row per player of each match that names four different players; won is null without a winner.
-- uses: current_matches
SELECT *, team = winning_team AS won
FROM (
    SELECT *, unnest([team_1_backhand, team_1_drive, team_2_backhand, team_2_drive]) AS player,
              unnest([team_1_drive, team_1_backhand, team_2_drive, team_2_backhand]) AS partner,
              unnest([1, 1, 2, 2]) AS team, unnest([true, false, true, false]) AS on_backhand
    FROM current_matches WHERE has_lineup
)
