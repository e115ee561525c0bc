-- The newest bronze row of each match.
-- uses: stored_matches
SELECT * FROM stored_matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC) = 1
