SELECT match_id, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM bronze_points GROUP BY match_id QUALIFY estimated_rows >= 0.004 * total_rows
