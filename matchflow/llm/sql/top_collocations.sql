WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, words[first:first + size - 1] AS words, count(*) AS f
    FROM (SELECT *, generate_subscripts(words, 1) AS first FROM pieces), range(1, 6) sizes(size)
    WHERE first + size - 1 <= len(words)
    GROUP BY ALL HAVING f >= 100
), candidates AS (
    SELECT *, array_to_string(words, ' ') AS phrase FROM counts WHERE len(words) > 1
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.f >= own.f AND len(longer.words) > len(own.words)
            AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, phrase, cuts.f AS a, head.f AS l, tail.f AS r, n,
        (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
    JOIN counts head ON head.lang = cuts.lang AND head.words = cuts.words[:k]
    JOIN counts tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
