"""DuckDB reference SQL for the ``vocabulary`` queries."""

from quillcast.plans.text_sql import (
    CORPUS,
    UNKNOWN_ID,
    VALID_VECTOR_LINES,
    explode_tokens,
)

VOCABULARY = f"SELECT token, max(token_id) AS token_id, count(*) AS n_lines FROM ({VALID_VECTOR_LINES}) GROUP BY token"

WORD_VECTORS = f"SELECT * FROM ({VALID_VECTOR_LINES}) QUALIFY token_id = max(token_id) OVER (PARTITION BY token)"

EMBEDDING_TABLE = f"""
    SELECT token_id, 'word' AS kind, token, vector FROM ({VALID_VECTOR_LINES})
    UNION ALL SELECT {UNKNOWN_ID}, 'unk', NULL, repeat([0::FLOAT], 300)
    UNION ALL SELECT {UNKNOWN_ID} + 1, 'pad', NULL, repeat([0::FLOAT], 300)
"""

USED_VECTORS = f"""
    SELECT token, token_id, n_uses, vector
    FROM ({WORD_VECTORS})
    JOIN (SELECT token, count(*) AS n_uses FROM ({explode_tokens(CORPUS)}) GROUP BY token) USING (token)
"""

_FLAGGED_TOKENS = f"""
    SELECT source, qid, token, token_id IS NULL AS missed
    FROM ({explode_tokens(CORPUS)}) LEFT JOIN ({VOCABULARY}) USING (token)
"""

COVERAGE = f"""
    SELECT source, count(token) AS n_tokens, count(token) FILTER (missed) AS n_unknown,
           avg(missed::INT) AS unknown_share, count(DISTINCT token) AS distinct_tokens,
           count(DISTINCT token) FILTER (missed) AS distinct_unknown,
           count(DISTINCT qid) - count(DISTINCT qid) FILTER (NOT missed) AS all_unknown_questions
    FROM (VALUES ('questions'), ('test_questions')) AS sources (source) LEFT JOIN ({_FLAGGED_TOKENS}) USING (source)
    GROUP BY source
"""

MOST_USED_UNKNOWN_TOKENS = f"""
    SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token))::INT AS place, count(*) AS n_uses,
           count(DISTINCT (source, qid)) AS n_questions
    FROM ({_FLAGGED_TOKENS})
    WHERE missed AND token <> ''
    GROUP BY token
    QUALIFY place <= 100
"""

CORRECTED_SENTENCES = f"""
    WITH used AS MATERIALIZED ({explode_tokens(CORPUS)}),
    tokens AS MATERIALIZED (
        SELECT token, coalesce(n_uses, 0) AS n_uses, token_id IS NOT NULL AS known
        FROM (SELECT token, count(*) AS n_uses FROM used GROUP BY token) FULL JOIN ({VOCABULARY}) USING (token)),
    words AS (SELECT * FROM tokens WHERE regexp_full_match(token, '[A-Za-z'']+')),
    corrections AS (
        SELECT w.token,
               first(k.token ORDER BY levenshtein(lower(w.token), lower(k.token)), k.n_uses DESC, k.token)
                   AS replacement
        FROM words w JOIN words k ON NOT w.known AND k.known AND levenshtein(lower(w.token), lower(k.token)) <= 1
        GROUP BY w.token)
    SELECT source, qid, sent_pos, list(coalesce(replacement, token) ORDER BY token_pos) AS tokens,
           count(replacement)::INT AS n_corrected, count_if(NOT known AND replacement IS NULL)::INT AS n_unknown
    FROM used JOIN tokens USING (token) LEFT JOIN corrections USING (token)
    GROUP BY source, qid, sent_pos
"""
