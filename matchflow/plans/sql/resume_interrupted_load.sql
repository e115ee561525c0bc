-- uses: delivered_points
WITH points AS (
    SELECT year(fetched_at) AS batch_year, match_id, count(*) AS n FROM delivered_points
    WHERE doc_seq IN (SELECT max(doc_seq) FROM score_docs GROUP BY id, year(fetched_at)) GROUP BY ALL
)
SELECT m.*, coalesce(n, 0) AS point_rows
FROM (SELECT year(fetched_at)::INT AS batch_year, id AS match_id, count(*) AS match_rows FROM match_docs GROUP BY ALL) m
LEFT JOIN points USING (batch_year, match_id)
