"""Test queries on a few synthetic rows against hand-computed results rather than reference SQL."""

import hashlib
import math
from datetime import timedelta

import pytest

from quillcast.network.shape import ALL_TENSORS
from quillcast.plans import (
    count_models,
    deliveries,
    evaluation,
    features,
    text,
    vocabulary,
    weather,
)
from quillcast.schemas import WEEKLY_FEATURES
from quillcast.streaming.questions import stream_training_metrics
from quillcast.streaming.weather import stream_feature_means, stream_label_feature_join
from tests import odd_tables
from tests.odd_tables import START
from tests.support import assert_rows

UNKNOWN, PAD = 6, 7
NE = {"measure": "ndvi_ne"}


def make_weather_row(city, week, ndvi_ne, ndvi_nw=None, ndvi_se=None):
    return city, 2001, week, "2001-03-01", 1, ndvi_ne, ndvi_nw, ndvi_se, *[None] * 13


def vector(token, value):
    return " ".join([token, *[str(value)] * 300])


def score(step, qid, target, logit, split="valid"):
    return 1, split, step, qid, target, logit, START + timedelta(minutes=4 * step)


def softplus(x):
    return math.log(1 + math.exp(x))


def padded(*token_ids):
    return [*token_ids, *[PAD] * (40 - len(token_ids))]


# City 'b' has 52 weeks, enough to fit a model. Its ndvi_nw decreases linearly by week; its ndvi_se is symmetric.
TABLES = {
    "weekly_labels": [
        ("a", 2001, 1, 5),
        ("a", 2001, 2, 7),
        ("a", 2001, 2, -1),
        ("a", 2001, 9, 3),
    ]
    + [("b", 2001, week, 1) for week in range(52)],
    "weekly_features": [
        make_weather_row("a", 1, 1.0),
        make_weather_row("a", 1, 2.0),
        make_weather_row("a", 2, math.nan),
        make_weather_row("a", 3, 6.0),
    ]
    + [
        make_weather_row("b", week, None, 9.0 - 2 * week, abs(week - 25.5))
        for week in range(52)
    ],
    "weekly_test_features": [
        make_weather_row("a", 1, 10.0),
        make_weather_row("a", 2, None),
    ],
    "questions": [
        ("q1", "Why sky? The sea", 1),
        ("q2", "sea", 0),
        ("q3", None, 0),
        ("q4", "a. b. c. d", None),
    ],
    "test_questions": [("t2", "sky Why"), ("t1", "sea sea")],
    "vector_lines": [
        (0, vector("Why", 1)),
        (1, vector("sky", 2)),
        (3, vector("sky", -3)),
        (4, vector("sun", 4)),
    ]
    + [(5, "too short")],
    "model_weights": [(7, name, [2], [3.0, -4.0]) for name in ALL_TENSORS]
    + [(8, "out_b", [1], [0.0])],
    "step_scores": [
        *[
            score(0, "q1", 1, 2.0),
            score(0, "q2", 0, -1.0),
            score(0, "q2", 0, -1.0),
            score(0, "q4", 0, math.nan),
        ],
        *[
            score(10, "q1", 1, 0.5),
            score(10, "q2", 0, 1.0),
            score(10, "q4", 0, 0.0),
            score(10, "q1", 1, 9.0, "train"),
        ],
    ],
    "csv_files": [
        (
            0,
            "questions",
            START,
            'qid,question_text,target\r\n01,"a, ""b""\nc",1\n02,x,7\n',
        ),
        (
            1,
            "features",
            START,
            f"{','.join(WEEKLY_FEATURES.names)}\nc,2002,4,,8,0.5{',NaN' * 15}\nc,x",
        ),
        (2, "labels", START + timedelta(days=1), "header\na,2001,1,50\nc,2002,4,6"),
        (3, "labels", START, "header\na,2001,1,60\na,2001,9,-2"),
    ],
    "stop_words": [("THE",), ("sky",)],
}

QIDS_IN_HASH_ORDER = sorted(
    ["q1", "q2", "q3"], key=lambda qid: hashlib.md5(f"42:{qid}".encode()).hexdigest()
)
LATER_LOSS = (0.25 * softplus(-0.5) + softplus(1) + softplus(0)) / 3

# Maps each query to (row filters, columns to compare, expected rows).
QUERIES = {
    weather.join_labels_features: (
        {"city": "a"},
        "weekofyear total_cases month ndvi_ne",
        [
            (1, 5, 3, 1.0),
            (1, 5, 3, 2.0),
            (2, 7, 3, None),
            (2, -1, 3, None),
            (9, 3, None, None),
        ],
    ),
    stream_label_feature_join: (
        {"city": "a"},
        "weekofyear total_cases ndvi_ne",
        [(1, 5, 1.0), (1, 5, 2.0), (2, 7, None), (2, -1, None)],
    ),
    weather.weekly_join_audit: (
        {},
        "city label_rows feature_rows unmatched_labels unmatched_features repeated_label_keys joined_rows",
        [("a", 4, 4, 1, 1, 1, 5), ("b", 52, 52, 0, 0, 0, 52)],
    ),
    weather.weekly_design_matrix: (
        {"city": "a", "split_name": "train"},
        "weekofyear intercept month ndvi_ne",
        [
            (1, 1.0, 3.0, 1.0),
            (1, 1.0, 3.0, 2.0),
            (2, 1.0, 3.0, 1.5),
            (9, 1.0, 3.0, 1.5),
        ],
    ),
    weather.impute_test_from_train: (
        {},
        "weekofyear n_filled ndvi_ne",
        [(1, 0, 10.0), (2, 1, 3.0)],
    ),
    weather.describe_measures: (
        NE | {"split_name": "train"},
        "*",
        [("train", "ndvi_ne", 3, 53, 3.0, math.sqrt(7), 1.0, 1.5, 2.0, 4.0, 6.0)],
    ),
    weather.describe_vegetation_by_city: (
        {"city": "a"},
        "*",
        [("a", 3, 1, 3.0, math.sqrt(7), 1.0, 1.5, 2.0, 4.0, 6.0)],
    ),
    stream_feature_means: (NE | {"city": "a"}, "*", [("a", "ndvi_ne", 3, 1, 3.0)]),
    count_models.feature_correlations: (
        {"feature_b": "weekofyear", "feature_a": ("ndvi_ne", "ndvi_nw", "ndvi_se")},
        "city feature_a correlation",
        [("b", "ndvi_ne", None), ("b", "ndvi_nw", -1.0), ("b", "ndvi_se", 0.0)],
    ),
    deliveries.read_question_files: ({}, "*", [(0, "01", 'a, "b"\nc', 1)]),
    deliveries.read_feature_files: (
        {},
        "*",
        [(1, "c", 2002, 4, None, 8, 0.5, *[None] * 15)],
    ),
    deliveries.merge_label_files: (
        {"city": ("a", "c")},
        "city weekofyear total_cases file_id",
        [("a", 1, 50, 2), ("a", 2, 7, None), ("a", 9, 3, None), ("c", 4, 6, 2)],
    ),
    deliveries.export_questions_csv: ({}, "*", TABLES["questions"]),
    text.question_sentences: (
        {},
        "qid sent_pos sentence n_sentences",
        [("q1", 0, "Why sky", 2), ("q1", 1, "The sea", 2), ("q2", 0, "sea", 1)]
        + [("q4", 0, "a", 3), ("q4", 1, "b", 3), ("q4", 2, "c", 3)],
    ),
    text.question_tokens: (
        {"qid": "q1"},
        "sent_pos token_pos token",
        [(0, 0, "Why"), (0, 1, "sky"), (1, 0, "The"), (1, 1, "sea")],
    ),
    text.padded_token_ids: (
        {"qid": "q1"},
        "*",
        [("q1", 0, 2, padded(0, 3), 1), ("q1", 1, 2, padded(UNKNOWN, UNKNOWN), 1)],
    ),
    text.regroup_sentences: (
        {"qid": ("q1", "q3")},
        "qid n_sentences lengths token_ids",
        [
            ("q1", 2, [2, 2, 0], [padded(0, 3), padded(UNKNOWN, UNKNOWN), padded()]),
            ("q3", 0, [0] * 3, [padded()] * 3),
        ],
    ),
    text.remove_stop_words: (
        {"qid": "q1"},
        "sent_pos tokens n_removed",
        [(0, ["Why"], 1), (1, ["sea"], 1)],
    ),
    text.sequence_length_profile: (
        {},
        "seq_length n cumulative_share",
        [
            (0, 1, 1 / 6),
            (1, 3, 4 / 6),
            (2, 1, 5 / 6),
            (4, 1, 1.0),
            (1, 5, 5 / 9),
            (2, 4, 1.0),
        ],
    ),
    vocabulary.vocabulary_index: (
        {},
        "*",
        [("Why", 0, 1), ("sky", 3, 2), ("sun", 4, 1)],
    ),
    vocabulary.build_embedding_table: (
        {"token": ("sky", None)},
        "token_id kind vector",
        [
            (1, "word", [2.0] * 300),
            (3, "word", [-3.0] * 300),
            (UNKNOWN, "unk", [0.0] * 300),
            (PAD, "pad", [0.0] * 300),
        ],
    ),
    vocabulary.corpus_embedding_subset: (
        {},
        "*",
        [("Why", 0, 2, [1.0] * 300), ("sky", 3, 2, [-3.0] * 300)],
    ),
    vocabulary.vocabulary_coverage: (
        {},
        "*",
        [("questions", 8, 6, 0.75, 7, 5, 2), ("test_questions", 4, 2, 0.5, 3, 1, 1)],
    ),
    vocabulary.top_unknown_tokens: (
        {},
        "*",
        [
            ("sea", 1, 4, 3),
            ("The", 2, 1, 1),
            ("a", 3, 1, 1),
            ("b", 4, 1, 1),
            ("c", 5, 1, 1),
        ],
    ),
    features.embed_sentences: (
        {"qid": "t2"},
        "n_tokens slot_firsts slot_norms",
        [
            (
                2,
                [-3.0, 1.0, *[0.0] * 38],
                [3 * math.sqrt(300), math.sqrt(300), *[0.0] * 38],
            )
        ],
    ),
    features.max_pooled_word_vectors: (
        {},
        "qid n_tokens features",
        [("t1", 2, [0.0] * 300), ("t2", 2, [1.0] * 300)],
    ),
    evaluation.training_metrics_log: (
        {"step": 10, "split_name": "valid"},
        "metric metric_value",
        [("loss", LATER_LOSS), ("accuracy", 1 / 3), ("auc", 0.5), ("f1", 0.0)],
    ),
    stream_training_metrics: (
        {"split_name": "valid"},
        "n loss accuracy f1",
        [
            (2, (0.25 * softplus(-2) + softplus(-1)) / 2, 1.0, 1.0),
            (3, LATER_LOSS, 1 / 3, 0.0),
        ],
    ),
    evaluation.confusion_matrices: (
        {"step": 10, "split_name": "valid"},
        "actual predicted n",
        [(0, 0, 1), (0, 1, 1), (1, 0, 1), (1, 1, 0)],
    ),
    evaluation.run_roc_auc: (
        {},
        "*",
        [(1, "valid", 2, 3, 5 / 6), (1, "train", 1, 0, None)],
    ),
    evaluation.best_validation_step: ({}, "*", [(1, 2, 0, 1.0, 10, 0.0)]),
    evaluation.tune_logit_threshold: (
        {},
        "*",
        [(1, 0, 2.0, 1.0, 1.0), (1, 10, 0.5, 2 / 3, 0.0)],
    ),
    evaluation.validation_curves: (
        {},
        "*",
        [
            (1, 1.0, 0, 1, 0.0, 0.0, 0.5),
            (1, 0.5, 1, 1, 0.5, 1.0, 0.5),
            (1, 0.0, 1, 2, 1 / 3, 1.0, 1.0),
        ],
    ),
    evaluation.validation_predictions: (
        {"qid": "q2"},
        "step question_text probability prediction",
        [(0, "sea", 1 / (1 + math.e), 0), (10, "sea", math.e / (1 + math.e), 1)],
    ),
    evaluation.misclassified_questions: (
        {},
        "qid n_scored n_wrong n_runs_wrong",
        [("q1", 2, 1, 1), ("q2", 2, 1, 1)],
    ),
    evaluation.errors_by_text_shape: (
        {},
        "*",
        [
            (1, 2, False, 2, 0.5, 2 / 3),
            (1, 1, False, 2, 0.5, 0.0),
            (1, 3, True, 1, 1.0, 0.0),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(result_of, tiny_dir, query):
    filters, columns, expected = QUERIES[query]
    allowed_values = {
        name: value if isinstance(value, tuple) else (value,)
        for name, value in filters.items()
    }
    result = result_of(query, tiny_dir)
    column_names = result.column_names if columns == "*" else columns.split()
    rows = [
        row
        for row in result.to_pylist()
        if all(row[name] in values for name, values in allowed_values.items())
    ]
    assert_rows([[row[name] for name in column_names] for row in rows], expected)
