WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
), occurrences AS (
    SELECT lang, unnest([words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
    FROM pieces, range(1, 4) AS sizes(size)
), counts AS (
    SELECT lang, words, count(*) AS f FROM occurrences GROUP BY ALL
), candidates AS (
    SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT c.lang, c.words, a, head.f AS l, tail.f AS r, (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
), inside AS (
    SELECT lang, unnest([words[:2], words[2:]]) AS words, a AS longer FROM candidates WHERE len(words) = 3
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts c
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * longer >= 50 * c.a)
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(words) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
