-- The landed documents that have an integer id.
-- uses: landed_files
SELECT feed, file_id, position::INT AS position, TRY_CAST(document ->> 'id' AS BIGINT) AS id, document
FROM (SELECT feed, file_id, generate_subscripts(records, 1) AS position, unnest(records) AS document FROM landed_files)
WHERE json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
