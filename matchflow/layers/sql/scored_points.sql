-- Every bronze point row, scored.
-- uses: stored_sheets as sheets, scored_rows
SELECT * FROM scored_rows
