SELECT * FROM bronze_matches WHERE duration IS NULL
