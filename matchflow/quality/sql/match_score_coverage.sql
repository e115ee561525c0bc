-- uses: delivered_points
WITH ids AS (
    SELECT id, count(*) - count(score_seq) AS match_documents, count(score_seq) AS score_documents,
           max(score_seq) AS score_doc_seq
    FROM (SELECT id, NULL AS score_seq FROM match_docs UNION ALL SELECT id, doc_seq FROM score_docs) GROUP BY id
)
SELECT ids.*, coalesce(n, 0) AS point_count,
       CASE WHEN match_documents = 0 THEN 'no_match' WHEN score_documents = 0 THEN 'no_score'
            WHEN s.sets IS NULL THEN 'no_sets' WHEN n IS NULL THEN 'no_points' ELSE 'ok' END AS state
FROM ids
LEFT JOIN score_docs s ON s.doc_seq = score_doc_seq
LEFT JOIN (SELECT doc_seq, count(*) AS n FROM delivered_points GROUP BY ALL) p ON p.doc_seq = score_doc_seq
