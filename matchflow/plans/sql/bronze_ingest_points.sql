-- uses: landed_sheets
SELECT * EXCLUDE (sheet, arrival), TIMESTAMP '2025-01-01' AS created_at FROM landed_sheets
