-- uses: current_documents, resolve_team_sides
WITH target AS (
    SELECT * FROM bronze_matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
), source AS (
    SELECT d.id, played_at, category, round_name, one.backhand, one.drive, two.backhand, two.drive,
           score, winner, duration, fetched_at
    FROM current_documents d
    JOIN resolve_team_sides one ON one.doc_seq = d.doc_seq AND one.team = 1
    JOIN resolve_team_sides two ON two.doc_seq = d.doc_seq AND two.team = 2
)
SELECT target.*, if(source.id IS NULL, 'untouched', 'stale') AS action
FROM target LEFT JOIN source ON source.id = target.id WHERE source.id IS NULL OR fetched_at <= created_at
UNION ALL
SELECT source.*, if(target.id IS NULL, 'inserted', 'updated')
FROM source LEFT JOIN target ON source.id = target.id WHERE target.id IS NULL OR fetched_at > created_at
