-- uses: landed_files
SELECT feed, file_id,
       CASE WHEN NOT is_json THEN 'invalid_json' WHEN f.records IS NULL THEN 'missing_key'
            WHEN len(f.records) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       coalesce(len(f.records), 0) AS records,
       coalesce(len([r FOR r IN f.records IF coalesce(json_type(r, '$.id'), '') NOT IN ('BIGINT', 'UBIGINT')]), 0)
           AS without_id,
       coalesce(len([r FOR r IN f.records IF feed = 'score' AND coalesce(json_type(r, '$.sets'), 'NULL') = 'NULL']), 0)
           AS without_sets
FROM landed_files f
