-- Every landed file with its record array, if it has one.
WITH files AS (
    SELECT 'match' AS feed, file_id, body FROM match_files
    UNION ALL SELECT 'score', file_id, body FROM score_files
    UNION ALL SELECT 'player', file_id, body FROM player_files
), parsed AS (
    SELECT feed, file_id, TRY_CAST(body AS JSON) AS content FROM files
)
SELECT feed, file_id, content IS NOT NULL AS is_json,
       CASE WHEN feed <> 'player' AND json_type(content, '$.matches') = 'ARRAY'
            THEN json_extract(content, '$.matches[*]')
            WHEN json_type(content, '$.data') = 'ARRAY' THEN json_extract(content, '$.data[*]') END AS records
FROM parsed
