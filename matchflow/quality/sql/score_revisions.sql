-- uses: delivered_points
WITH ordered AS (
    SELECT doc_seq, id AS match_id, lag(doc_seq) OVER (PARTITION BY id ORDER BY fetched_at, doc_seq) AS previous_doc_seq
    FROM score_docs
), newer AS (
    SELECT doc_seq, set_number, game_number, point_number, point_score_start FROM delivered_points
), older AS (
    SELECT ordered.doc_seq, newer.* EXCLUDE (doc_seq) FROM ordered JOIN newer ON newer.doc_seq = previous_doc_seq
)
SELECT ordered.*, coalesce(gained, 0) AS added, coalesce(lost, 0) AS removed,
       CASE WHEN previous_doc_seq IS NULL THEN 'first' WHEN lost > 0 THEN 'rewritten'
            WHEN gained > 0 THEN 'extended' ELSE 'same' END AS change
FROM ordered
LEFT JOIN (SELECT doc_seq, count(*) AS gained FROM (FROM newer EXCEPT FROM older) GROUP BY ALL) USING (doc_seq)
LEFT JOIN (SELECT doc_seq, count(*) AS lost FROM (FROM older EXCEPT FROM newer) GROUP BY ALL) USING (doc_seq)
