-- uses: current_matches
SELECT bronze_points.*, played_on
FROM bronze_points JOIN current_matches ON id = match_id
WHERE played_on BETWEEN '2024-04-01' AND '2024-09-30'
