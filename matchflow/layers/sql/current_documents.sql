-- The newest document of each match, with its day and minutes read.
-- uses: text_readings
SELECT m.*, d.day AS played_on, t.minutes AS duration_minutes
FROM match_docs m
LEFT JOIN text_readings d ON d.text = m.played_at
LEFT JOIN text_readings t ON t.text = m.duration
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, doc_seq DESC) = 1
