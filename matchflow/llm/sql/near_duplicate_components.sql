-- uses: numbered_words
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
        translate(string_agg(word, ' ') OVER five, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM numbered_words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER five = 5 OR place = 1
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS x_id, y.doc_id AS y_id, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT x_id, y_id FROM shared JOIN sizes x ON x.doc_id = x_id JOIN sizes y ON y.doc_id = y_id
    WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, y_id FROM reachable JOIN links ON x_id = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
