-- uses: current_matches
WITH daily AS (
    SELECT category, played_on AS day, count(*) AS n FROM current_matches
    WHERE category IS NOT NULL AND played_on IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT category, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM daily GROUP BY category
)
SELECT category, day, coalesce(n, 0) AS match_count,
       (sum(coalesce(n, 0)) OVER (days ROWS 6 PRECEDING))::BIGINT AS matches_last_7_days,
       (day - max(if(n > 0, day, NULL)) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INT
           AS days_since_previous
FROM calendar LEFT JOIN daily USING (category, day)
WINDOW days AS (PARTITION BY category ORDER BY day)
