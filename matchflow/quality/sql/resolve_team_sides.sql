WITH teams AS (
    SELECT doc_seq, 1 AS team, id, players.team_1 AS listed FROM match_docs
    UNION ALL SELECT doc_seq, 2, id, players.team_2 FROM match_docs
), claims AS (
    SELECT *, [p.name FOR p IN listed IF lower(p.side) = 'backhand'][-1] AS claims_backhand,
              [p.name FOR p IN listed IF lower(p.side) = 'drive'][-1] AS claims_drive
    FROM teams
)
SELECT doc_seq, team, id, coalesce(claims_backhand, listed[1].name) AS backhand,
       coalesce(claims_drive, listed[2].name) AS drive,
       if(claims_backhand IS NOT NULL, 'side', if(backhand IS NULL, 'none', 'position')) AS backhand_source,
       if(claims_drive IS NOT NULL, 'side', if(drive IS NULL, 'none', 'position')) AS drive_source,
       coalesce(backhand = drive, false) AS same_name
FROM claims
