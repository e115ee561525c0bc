-- uses: stored_matches
SELECT strftime(played_on, '%Y-%m') AS month, count(*) AS loads, count(*) FILTER (delay <= 1) AS within_1_days,
       count(*) FILTER (delay <= 7) AS within_7_days, count(*) FILTER (delay <= 30) AS within_30_days,
       max(delay)::INT AS longest_delay_days
FROM (SELECT DISTINCT id, created_at, played_on, created_at::DATE - played_on AS delay FROM stored_matches)
WHERE played_on IS NOT NULL GROUP BY ALL
