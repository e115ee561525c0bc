-- What each duration or day text of the stored, delivered and landed matches means.
-- uses: landed_matches
WITH texts AS (
    SELECT unnest([duration, played_at]) AS text FROM bronze_matches
    UNION SELECT unnest([duration, played_at]) FROM match_docs
    UNION SELECT unnest([duration, played_at]) FROM landed_matches
), fields AS (
    SELECT text, [regexp_replace(f, '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR f IN string_split(text, ':')] AS f
    FROM texts
)
SELECT text,
       CASE WHEN regexp_full_match(f[1], '[+-]?(\d+\.?\d*|\.\d+)') AND regexp_full_match(f[2], '[+-]?(\d+\.?\d*|\.\d+)')
            THEN TRY_CAST(f[1] AS DOUBLE) * 60 + TRY_CAST(f[2] AS DOUBLE) END AS minutes,
       CASE WHEN NOT contains(f[1] || f[2], '.') THEN minutes END AS whole_minutes,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') AND text >= '0001' THEN TRY_CAST(text AS DATE) END AS day
FROM fields
