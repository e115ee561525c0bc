SELECT * FROM bronze_matches ORDER BY id, created_at LIMIT 5
