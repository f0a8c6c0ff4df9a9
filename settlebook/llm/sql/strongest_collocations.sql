WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]'
    )) AS piece
    FROM documents
),
words AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
),
totals AS (
    SELECT lang, sum(len(words))::BIGINT AS n FROM words GROUP BY lang
),
occurrences AS (
    SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM words, range(1, 5) AS sizes (size)
),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL HAVING count(*) >= 30
),
inside AS (
    SELECT lang, words[low : high] AS words, max(f) AS longer
    FROM counts, range(1, 5) AS lows (low), range(1, 5) AS highs (high)
    WHERE low < high AND high <= len(words) AND high - low + 1 < len(words)
    GROUP BY ALL
),
cuts AS (
    SELECT lang, words, f AS a, unnest(range(1, len(words))) AS k FROM counts
),
weakest AS (
    SELECT cuts.lang, cuts.words, a, head.f AS l, tail.f AS r,
        (2000000::HUGEINT * a // (head.f + tail.f))::BIGINT AS score
    FROM cuts
    JOIN counts AS head ON head.lang = cuts.lang AND head.words = cuts.words[: k]
    JOIN counts AS tail ON tail.lang = cuts.lang AND tail.words = cuts.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
),
kept AS (
    SELECT lang, array_to_string(words, ' ') AS phrase, a, l, r, n, score
    FROM weakest JOIN totals USING (lang) LEFT JOIN inside USING (lang, words)
    WHERE 100 * coalesce(longer, 0) < 80 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept
QUALIFY rank <= 2000
