WITH fields AS (
    SELECT doc_seq, id, fetched_at, unnest(['played_at', 'category', 'status', 'score', 'winner', 'duration']) AS field,
           unnest([played_at, category, status, score, winner, duration]) AS new_value
    FROM match_docs
)
SELECT doc_seq, field, id, fetched_at, lag(new_value) OVER versions AS old_value, new_value
FROM fields
WINDOW versions AS (PARTITION BY id, field ORDER BY fetched_at, doc_seq)
QUALIFY row_number() OVER versions > 1 AND old_value IS DISTINCT FROM new_value
