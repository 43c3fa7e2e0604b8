"""Tests for the factorisation machine and quality scoring. All texts, including low-quality ones, are synthetic."""

import zlib
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from quillcast.llm import queries
from quillcast.llm.factorisation import (
    NUM_FEATURES,
    FactorisationMachine,
    TrainingConfig,
    SparseRows,
    minimise,
)
from quillcast.llm.quality import (
    QualityModel,
    extract_document_features,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from quillcast.operators.columns import MissingColumnsError
from quillcast.session import run_in_parallel
from tests.llm import made_up
from tests.support import assert_rows, physical_plan

TEXTS = [text or "" for text in made_up.EDGE_CASE_TEXTS]


def extract_features(texts):
    return extract_document_features(
        pa.array(texts), np.zeros((len(texts), 0), np.int64)
    )


def make_random_model(rank=3):
    return FactorisationMachine.of(
        np.random.default_rng(0).normal(0, 0.2, (1 + rank, NUM_FEATURES))
    )


def make_quality_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_sum_of_squares_logits_match_explicit_pairwise_interactions():
    rows = extract_features(TEXTS[:-1])
    model = make_random_model()
    expected = []
    for start, end in pairwise(rows.offsets):
        terms = (
            model.parameters[:, rows.features[start:end]] * rows.values[start:end]
        ).T
        expected.append(
            terms[:, 0].sum()
            + sum(left[1:] @ right[1:] for left, right in combinations(terms, 2))
        )
    assert model.logits(rows)[0] == pytest.approx(expected, abs=1e-6)


def test_gradient_matches_finite_differences():
    batches = [(extract_features(TEXTS[:-1]), np.arange(len(TEXTS) - 1) % 2)]
    model = make_random_model()
    direction = np.random.default_rng(1).normal(size=model.parameters.shape)
    model_plus, model_minus = (
        FactorisationMachine.of(model.parameters + h * direction) for h in (1e-6, -1e-6)
    )
    slope = (
        model_plus.summed_loss(batches)[0] - model_minus.summed_loss(batches)[0]
    ) / 2e-6
    assert model.summed_loss(batches)[1] @ direction.ravel() == pytest.approx(
        slope, rel=1e-4
    )


def test_minimise_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 900.0])
    solution = minimise(
        lambda x: (scales @ (x - 2) ** 2 / 2, scales * (x - 2)), np.zeros(3), 40
    )
    assert solution == pytest.approx([2, 2, 2], abs=1e-3)


def test_features_cover_full_text_and_are_independent_of_batch():
    batch_features = extract_features(TEXTS).packed().to_pylist()
    assert batch_features == [
        extract_features([text]).packed()[0].as_py() for text in TEXTS
    ]
    assert (
        extract_features([TEXTS[-1] + " unheard"]).packed()[0].as_py()
        != batch_features[-1]
    )
    np.testing.assert_equal(
        tuple(SparseRows.unpacked(pa.array(batch_features))),
        tuple(extract_features(TEXTS)),
    )


def test_learns_word_metadata_interactions_where_linear_model_fails(spark):
    rows = [
        (key, f"{made_up.generate_text(key // 4, 3)} {['sweet', 'salty'][key % 2]}")
        for key in range(1200)
    ]
    documents_df = made_up.documents(spark, rows).withColumn(
        "dish", when(col("doc_id") % 4 > 1, "soup")
    )
    labels_df = make_quality_labels(
        spark, [(key, int(key % 4 in (0, 3))) for key in range(1000)]
    )

    def evaluate_accuracy(rank):
        model = fit_quality_model(
            documents_df,
            labels_df,
            ["dish", "a.b"],
            fitting=TrainingConfig(rank, passes=25),
        )
        held_out_scores = (
            score_quality(documents_df, model)
            .where("doc_id >= 1000")
            .select("doc_id", "score")
            .collect()
        )
        return np.mean(
            [(score > 0.5) == (key % 4 in (0, 3)) for key, score in held_out_scores]
        )

    linear_accuracy, interaction_accuracy = run_in_parallel(
        spark, evaluate_accuracy, [0, 4]
    )
    assert linear_accuracy < 0.8 and interaction_accuracy == 1


def test_edge_case_rows_are_scored_independently_without_shuffle(spark):
    documents_df = made_up.documents(spark, made_up.make_edge_case_rows())
    model = QualityModel(make_random_model())
    expected = [
        (key, model.machine.probabilities(extract_features([text or ""]))[0])
        for key, text in made_up.make_edge_case_rows()
    ]
    scored_df = score_quality(documents_df, model)
    assert (
        scored_df.columns == documents_df.columns
        and physical_plan(scored_df).count("Exchange") == 1
    )
    assert_rows(scored_df.select("doc_id", "score"), expected)
    filtered_df = drop_low_quality(documents_df, model, keeping_score=expected[5][1])
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(key, "other") for key, score in expected if score >= expected[5][1]],
    )
    assert score_quality(documents_df.limit(0), model).isEmpty()
    with pytest.raises(MissingColumnsError):
        score_quality(documents_df, model._replace(metadata=("site",)))


def test_fit_handles_edge_case_labels_and_example_limit(spark):
    documents_df = made_up.documents(spark, made_up.make_edge_case_rows())
    invalid_labels = [(None, 1), (3, None), (4, 7), (99, 1)]
    conflicting_labels = [(5, 1), (5, 0), (0, 0)]
    cases = [
        (documents_df, [], 9),
        (documents_df, invalid_labels, 9),
        (documents_df.limit(0), conflicting_labels, 9),
    ]
    cases += [
        (documents_df, conflicting_labels, 0),
        (documents_df, conflicting_labels + invalid_labels, 9),
    ]

    def fit_and_score(case):
        model = fit_quality_model(
            case[0],
            make_quality_labels(spark, case[1]),
            ["n_chars"],
            case[2],
            TrainingConfig(passes=6),
        )
        return {
            score
            for (score,) in score_quality(documents_df, model).select("score").collect()
        }

    *untrained_scores, trained_scores = run_in_parallel(spark, fit_and_score, cases)
    assert untrained_scores == [{0.5}] * 4 and max(trained_scores) < 0.5


def test_quality_scores_query_is_accurate_without_label_leakage(
    spark, medium_dir, tmp_path
):
    documents_pdf, labels_pdf = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pandas()
        for name in ("documents", "labels")
    )
    held_out = labels_pdf.doc_id.map(lambda key: zlib.crc32(str(key).encode()) % 5 == 0)
    labels_pdf.assign(
        quality=labels_pdf.quality.where(~held_out, 1 - labels_pdf.quality)
    ).to_parquet(tmp_path / "labels.parquet")
    documents_pdf.assign(lang="x", source="y", n_chars=0)[::-1].to_parquet(
        tmp_path / "documents.parquet"
    )

    baseline, perturbed = run_in_parallel(
        spark,
        lambda path: queries.quality_scores(spark, path).toArrow(),
        [medium_dir, tmp_path],
    )
    assert_rows(perturbed, baseline, tolerance=0)
    joined_pdf = labels_pdf.merge(baseline.to_pandas())
    assert (
        len(baseline) == len(documents_pdf) and (joined_pdf.held_out == held_out).all()
    )
    assert (joined_pdf.predicted == (joined_pdf.score >= 0.3)).all() and (
        joined_pdf.predicted == joined_pdf.quality
    )[held_out].mean() >= 0.95
