WITH gaps AS (
    SELECT id, fetched_at,
           fetched_at > lag(fetched_at) OVER (PARTITION BY id ORDER BY fetched_at) + INTERVAL 30 MINUTES AS after_gap
    FROM score_docs
)
SELECT id AS match_id, min(fetched_at) AS session_start, max(fetched_at) AS session_end, count(*) AS documents
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY id ORDER BY fetched_at) AS session FROM gaps)
GROUP BY id, session
