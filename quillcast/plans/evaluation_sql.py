"""DuckDB reference SQL for the ``evaluation`` queries."""

from quillcast.plans.text_sql import with_sentences

SCORES = """
    (SELECT DISTINCT *, (logit >= 0.7::DOUBLE)::INT AS predicted
     FROM step_scores WHERE target IN (0, 1) AND isfinite(logit))
"""
_VALIDATION = f"(SELECT * FROM {SCORES} WHERE split_name = 'valid')"

LOSS = """
    avg(CASE WHEN target = 1 THEN 0.25 * (greatest(-logit, 0) + ln(1 + exp(-abs(logit))))
             ELSE greatest(logit, 0) + ln(1 + exp(-abs(logit))) END)
"""
ACCURACY = "avg((predicted = target)::INT)"
F1 = "coalesce(2 * sum(predicted * target) / nullif(sum(predicted + target), 0), 0)"

# ROC AUC from the Mann-Whitney U statistic, using the mid-ranks added by ``_ranked_scores_sql``.
_AUC = "(sum(mid_rank * target) - sum(target) * (sum(target) + 1) / 2) / nullif(sum(target) * sum(1 - target), 0)"


def _ranked_scores_sql(keys: str) -> str:
    return f"""
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY logit)
                  + (count(*) OVER (PARTITION BY {keys}, logit) - 1) / 2 AS mid_rank
        FROM {SCORES}
    """


METRIC_HISTORY = f"""
    SELECT run_id, split_name, step, unnest(['loss', 'accuracy', 'auc', 'f1']) AS metric,
           unnest([{LOSS}, {ACCURACY}, {_AUC}, {F1}]) AS metric_value
    FROM ({_ranked_scores_sql("run_id, split_name, step")})
    GROUP BY run_id, split_name, step
"""

CONFUSION_MATRICES = f"""
    SELECT run_id, split_name, step, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
           unnest([count(*) FILTER (cell = 0), count(*) FILTER (cell = 1),
                   count(*) FILTER (cell = 2), count(*) FILTER (cell = 3)]) AS n
    FROM (SELECT run_id, split_name, step, 2 * target + predicted AS cell FROM {SCORES})
    GROUP BY run_id, split_name, step
"""

ROC_AUCS = f"""
    SELECT run_id, split_name, sum(target)::BIGINT AS n_positive, sum(1 - target)::BIGINT AS n_negative, {_AUC} AS auc
    FROM ({_ranked_scores_sql("run_id, split_name")})
    GROUP BY run_id, split_name
"""

BEST_STEPS = f"""
    SELECT run_id, count(*) AS n_steps, first(step ORDER BY f1 DESC, step) AS best_step, max(f1) AS best_f1,
           max(step) AS last_step, first(f1 ORDER BY step DESC) AS last_f1
    FROM (SELECT run_id, step, {F1} AS f1 FROM {_VALIDATION} GROUP BY run_id, step)
    GROUP BY run_id
"""

_SWEEP = f"""
    SELECT DISTINCT run_id, step, logit, (sum(target) OVER above)::BIGINT AS tp,
           (sum(1 - target) OVER above)::BIGINT AS fp, sum(target) OVER pass AS positives,
           sum(1 - target) OVER pass AS negatives
    FROM {_VALIDATION}
    WINDOW pass AS (PARTITION BY run_id, step), above AS (PARTITION BY run_id, step ORDER BY logit DESC)
"""

BEST_THRESHOLDS = f"""
    SELECT run_id, step, logit AS best_threshold, 2 * tp / (tp + fp + positives) AS best_f1, default_f1
    FROM ({_SWEEP})
    JOIN (SELECT run_id, step, {F1} AS default_f1 FROM {_VALIDATION} GROUP BY run_id, step) USING (run_id, step)
    QUALIFY row_number() OVER (PARTITION BY run_id, step ORDER BY best_f1 DESC, logit DESC) = 1
"""

FINAL_CURVES = f"""
    SELECT run_id, logit AS threshold, tp, fp, tp / (tp + fp) AS precision_score,
           tp / nullif(positives, 0) AS recall_score, fp / nullif(negatives, 0) AS false_positive_rate
    FROM ({_SWEEP})
    QUALIFY step = max(step) OVER (PARTITION BY run_id)
"""

VALIDATION_PREDICTIONS = f"""
    SELECT run_id, step, qid, question_text, scores.target, 1 / (1 + exp(-logit)) AS probability,
           predicted AS prediction
    FROM {_VALIDATION} AS scores JOIN questions USING (qid)
"""

MISCLASSIFIED_QUESTIONS = f"""
    SELECT qid, question_text, target, n_scored, n_wrong, n_runs_wrong
    FROM questions
    JOIN (SELECT qid, count(*) AS n_scored, count(*) FILTER (predicted <> target) AS n_wrong,
                 count(DISTINCT run_id) FILTER (predicted <> target) AS n_runs_wrong
          FROM {_VALIDATION} GROUP BY qid) USING (qid)
    WHERE n_wrong > 0
"""

QUALITY_BY_TEXT_SHAPE = f"""
    SELECT run_id, n_sentences, truncated, count(*) AS n, {ACCURACY} AS accuracy, {F1} AS f1
    FROM {_VALIDATION}
    JOIN (SELECT qid, least(len(sentences), 3)::INT AS n_sentences,
                 len(sentences) > 3 OR len(list_filter(sentences[:3], lambda s: len(string_split(s, ' ')) > 40)) > 0
                     AS truncated
          FROM ({with_sentences("questions")})) USING (qid)
    GROUP BY run_id, n_sentences, truncated
"""
