"""DuckDB reference SQL for the ``batches`` queries."""

from quillcast.plans.text_sql import CORPUS, with_sentences

CLASS_COUNTS = """
    SELECT class_name, n, n / nullif((SELECT count(*) FROM questions), 0) AS share
    FROM (SELECT 'negative' AS class_name, count(*) AS n FROM questions WHERE target = 0
          UNION ALL SELECT 'positive', count(*) FROM questions WHERE target = 1
          UNION ALL SELECT 'unlabelled', count(*) FROM questions WHERE target IS NULL OR target NOT IN (0, 1)
          UNION ALL SELECT 'all', count(*) FROM questions)
"""

FIRST_QUESTIONS = """
    SELECT qid, row_number() OVER (ORDER BY qid) - 1 AS qid_num, question_text FROM test_questions QUALIFY qid_num < 10
"""

SCORING_BATCHES = f"""
    SELECT source, qid, row_number() OVER (PARTITION BY source ORDER BY qid) - 1 AS qid_num,
           qid_num // 10000 AS batch_id
    FROM {CORPUS}
"""

SENTENCE_OFFSETS = f"""
    SELECT qid, batch_id, n_sentences, (sum(n_sentences) OVER so_far - n_sentences)::BIGINT AS start_offset,
           (sum(n_sentences) OVER so_far)::BIGINT AS end_offset
    FROM (SELECT qid, (row_number() OVER (ORDER BY qid) - 1) // 10000 AS batch_id,
                 least(len(sentences), 3)::INT AS n_sentences
          FROM ({with_sentences("questions")}))
    WINDOW so_far AS (PARTITION BY batch_id ORDER BY qid)
"""

SHUFFLED_POSITIONS = """
    SELECT qid, target, row_number() OVER (ORDER BY md5('42:' || qid)) - 1 AS shuffle_pos,
           row_number() OVER (PARTITION BY target ORDER BY md5('42:' || qid)) - 1 AS class_pos
    FROM questions WHERE target IN (0, 1)
"""

STRATIFIED_SPLIT = f"""
    WITH classes AS (
        SELECT target, count(*) AS n, sum(count(*)) OVER () AS total, (total + 99) // 100 AS places
        FROM questions WHERE target IN (0, 1) GROUP BY target
    ), quotas AS (
        SELECT target, places * n // total
                       + (row_number() OVER (ORDER BY places * n % total DESC, target)
                          <= places - sum(places * n // total) OVER ())::INT AS quota
        FROM classes
    )
    SELECT qid, target, CASE WHEN class_pos < quota THEN 'holdout' ELSE 'train' END AS split_name
    FROM ({SHUFFLED_POSITIONS}) JOIN quotas USING (target)
"""
