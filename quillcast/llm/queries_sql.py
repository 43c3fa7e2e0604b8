"""DuckDB SQL reference implementations of corpus queries, used in tests."""

TOP_COLLOCATIONS = r"""
    WITH pieces AS (
        SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
        FROM (
            SELECT coalesce(lang, 'und') AS lang,
                   unnest(regexp_split_to_array(
                       translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                       '[.,;:!?\x0A-\x0D]')) AS piece
            FROM documents)),
    suffixes AS (
        SELECT lang, unnest(words) AS w1, unnest(words[2:]) AS w2, unnest(words[3:]) AS w3 FROM pieces),
    counts AS MATERIALIZED (
        SELECT lang, phrase, count(*) AS f
        FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM suffixes)
        WHERE phrase IS NOT NULL GROUP BY ALL HAVING count(*) >= 10),
    cuts AS MATERIALIZED (
        SELECT lang, phrase, f AS a, k,
               array_to_string(words[:k], ' ') AS head, array_to_string(words[k + 1:], ' ') AS rest
        FROM (SELECT *, string_split(phrase, ' ') AS words, unnest(range(1, len(string_split(phrase, ' ')))) AS k
              FROM counts)),
    held AS (
        SELECT lang, part AS phrase, max(a) AS longer
        FROM (SELECT lang, unnest([head, rest]) AS part, a FROM cuts) GROUP BY ALL),
    scored AS (
        SELECT c.lang, c.phrase, a, h.f AS l, t.f AS r,
               (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
        FROM cuts c
        JOIN counts h ON h.lang = c.lang AND h.phrase = c.head
        JOIN counts t ON t.lang = c.lang AND t.phrase = c.rest
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
           phrase, a, l, r, n, score
    FROM scored
    LEFT JOIN held USING (lang, phrase)
    JOIN (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang) USING (lang)
    WHERE 100 * coalesce(longer, 0) < 50 * a
    QUALIFY rank <= 2000
"""
