-- uses: landed_files
WITH RECURSIVE nodes AS (
    SELECT file_id, NULL::VARCHAR AS path, value
    FROM (SELECT file_id, unnest(records) AS value FROM landed_files WHERE feed = 'player')
    UNION ALL
    SELECT file_id, concat_ws('.', path, key), json_extract(value, '/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM nodes WHERE json_type(value) = 'OBJECT')
)
SELECT path, CASE json_type(value) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'ARRAY' THEN 'array'
                  WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS records, min(file_id) AS first_file_id
FROM nodes WHERE path IS NOT NULL AND json_type(value) <> 'OBJECT' GROUP BY ALL
