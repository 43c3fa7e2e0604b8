"""DuckDB reference SQL for the ``text`` queries."""

CORPUS = """
    (SELECT 'questions' AS source, qid, question_text FROM questions
     UNION ALL
     SELECT 'test_questions', qid, question_text FROM test_questions)
"""

VALID_VECTOR_LINES = r"""
    SELECT line_no AS token_id, f[1] AS token, list_transform(f[2:], lambda x: TRY_CAST(x AS FLOAT)) AS vector
    FROM (SELECT line_no, string_split(line_text, ' ') AS f FROM vector_lines)
    WHERE len(f) = 301 AND list_bool_and(list_transform(f[2:], lambda x:
        regexp_full_match(x, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(TRY_CAST(x AS DOUBLE)) IS TRUE))
"""

UNKNOWN_ID = "(SELECT coalesce(max(line_no) + 1, 0) FROM vector_lines)"


def with_sentences(table: str) -> str:
    """Build SQL that adds a ``sentences`` column of cleaned, untruncated sentences to ``table``."""
    return f"""
        SELECT *, list_transform(
            list_filter(
                flatten(list_transform(string_split(coalesce(question_text, ''), '. '),
                                       lambda piece: string_split(piece, '? '))),
                lambda piece: piece <> ''),
            lambda piece: regexp_replace(regexp_replace(replace(piece, '/', ' '), ' +', ' ', 'g'),
                                         '[^A-Za-z0-9'' ]', '', 'g')) AS sentences
        FROM {table}
    """


def explode_sentences(table: str) -> str:
    return f"""
        SELECT * EXCLUDE (question_text, sentences), (generate_subscripts(sentences[:3], 1) - 1)::INT AS sent_pos,
               unnest(sentences[:3]) AS sentence, len(sentences[:3])::INT AS n_sentences
        FROM ({with_sentences(table)})
    """


def explode_tokens(table: str) -> str:
    return f"""
        SELECT * EXCLUDE (tokens), (generate_subscripts(tokens, 1) - 1)::INT AS token_pos, unnest(tokens) AS token
        FROM (SELECT * EXCLUDE (sentence), string_split(sentence, ' ')[:40] AS tokens FROM ({explode_sentences(table)}))
    """


SENTENCES = f"SELECT qid, sent_pos, sentence, n_sentences, target FROM ({explode_sentences('questions')})"

TOKENS = f"SELECT qid, sent_pos, token_pos, token FROM ({explode_tokens('questions')})"

SENTENCE_IDS = f"""
    SELECT qid, sent_pos, count(*)::INT AS n_tokens,
           list_resize(list(coalesce(token_id, {UNKNOWN_ID}) ORDER BY token_pos), 40, {UNKNOWN_ID} + 1) AS token_ids,
           target
    FROM ({explode_tokens("questions")})
    LEFT JOIN (SELECT token, max(token_id) AS token_id FROM ({VALID_VECTOR_LINES}) GROUP BY token) USING (token)
    GROUP BY qid, sent_pos, target
"""

QUESTION_IDS = f"""
    SELECT qid, target, coalesce(len(lengths), 0)::INT AS n_sentences,
           list_resize(coalesce(lengths, []), 3, 0) AS lengths,
           list_resize(coalesce(grid, []), 3, repeat([{UNKNOWN_ID} + 1], 40)) AS token_ids
    FROM questions
    LEFT JOIN (SELECT qid, list(n_tokens ORDER BY sent_pos) AS lengths, list(token_ids ORDER BY sent_pos) AS grid
               FROM ({SENTENCE_IDS}) GROUP BY qid) USING (qid)
"""

TOKENS_WITHOUT_STOP_WORDS = f"""
    WITH tokens AS (
        SELECT qid, sent_pos, generate_subscripts(string_split(sentence, ' '), 1) AS place,
               unnest(string_split(sentence, ' ')) AS token
        FROM ({explode_sentences("questions")})
    ), flagged AS (
        SELECT *, lower(token) IN (SELECT lower(word) FROM stop_words WHERE strlen(word) = length(word)) AS stop
        FROM tokens
    )
    SELECT qid, sent_pos, coalesce(list(token ORDER BY place) FILTER (NOT stop), [])[:40] AS tokens,
           (count(*) FILTER (stop))::INT AS n_removed
    FROM flagged GROUP BY qid, sent_pos
"""

LENGTH_PROFILE = f"""
    WITH split AS ({with_sentences(CORPUS)}),
    lengths AS (
        SELECT 'sentences_per_question' AS unit, len(sentences)::INT AS seq_length FROM split
        UNION ALL
        SELECT 'tokens_per_sentence', len(string_split(unnest(sentences), ' '))::INT FROM split
    )
    SELECT *, sum(n) OVER (PARTITION BY unit ORDER BY seq_length) / sum(n) OVER (PARTITION BY unit) AS cumulative_share
    FROM (SELECT unit, seq_length, count(*) AS n FROM lengths GROUP BY ALL)
"""
