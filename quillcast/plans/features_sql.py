"""DuckDB reference SQL for the ``features`` queries that use no network layers."""

from quillcast.plans.text_sql import explode_tokens
from quillcast.plans.vocabulary_sql import WORD_VECTORS

_TOKEN_VECTORS = f"""
    SELECT qid, sent_pos, token_pos, coalesce(vector, repeat([0::FLOAT], 300)) AS vector
    FROM ({explode_tokens("test_questions")}) LEFT JOIN ({WORD_VECTORS}) USING (token)
"""

SENTENCE_SLOTS = f"""
    SELECT qid, sent_pos, count(*)::INT AS n_tokens,
           list_resize(list(sqrt(list_dot_product(vector::DOUBLE[], vector::DOUBLE[])) ORDER BY token_pos), 40, 0)
               AS slot_norms,
           list_resize(list(vector[1] ORDER BY token_pos), 40, 0) AS slot_firsts
    FROM ({_TOKEN_VECTORS})
    GROUP BY qid, sent_pos
"""

MAX_POOLED_VECTORS = f"""
    WITH maxima AS (
        SELECT qid, place, count(*) AS n, max(value) AS value
        FROM (SELECT qid, generate_subscripts(vector, 1) AS place, unnest(vector) AS value FROM ({_TOKEN_VECTORS}))
        GROUP BY qid, place
    )
    SELECT qid, coalesce(max(n), 0)::INT AS n_tokens, list(value ORDER BY place) FILTER (place > 0) AS features
    FROM test_questions LEFT JOIN maxima USING (qid)
    GROUP BY qid
"""
