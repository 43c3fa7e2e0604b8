"""Tests for Kneser-Ney models and toxicity scoring. The insults are synthetic nonsense words."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from quillcast.llm import kneser_ney, queries, toxicity
from quillcast.llm.words import MAX_NORMALIZED_WORD_BYTES, split_normalized_words
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.plain_network import f1, roc_auc
from tests.support import assert_rows, records

TEXTS = [generate_text(seed, 40) for seed in range(30)] + ["kalomirentusavor zzz zzz"]
PROBES = ["ka", "kalo", "kalomirentu", "bübüé", "zzz", "q", "unheardof"]


def reference_log_likelihood(texts, word):
    """Compute a word's log-likelihood with a naive, dictionary-based interpolated Kneser-Ney model."""

    def extract_longest_ngrams(word):
        padded_bytes = f" {word} ".encode()
        return [
            padded_bytes[max(0, end - 8) : end]
            for end in range(2, len(padded_bytes) + 1)
        ]

    longest_counts = Counter(
        ngram
        for text in texts
        for token in set(text.split())
        for ngram in extract_longest_ngrams(token)
    )
    observed_ngrams = {
        ngram[start:] for ngram in longest_counts for start in range(len(ngram))
    }
    counts = longest_counts + Counter(
        ngram[1:] for ngram in observed_ngrams if len(ngram) > 1
    )

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = [
            count for candidate, count in counts.items() if candidate[:-1] == ngram[:-1]
        ]
        backoff_prob = probability(ngram[1:])
        return (
            (max(counts[ngram] - 0.75, 0) + 0.75 * len(context_counts) * backoff_prob)
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    return sum(math.log(probability(ngram)) for ngram in extract_longest_ngrams(word))


def make_labelled_corpus(count):
    """Yield (doc_id, text) rows, inserting a few insults with random suffixes into every seventh text."""
    for key in range(100, 100 + count):
        rng = random.Random(key)
        words = generate_text(key, rng.randrange(20, 200)).split()
        for _ in range(2 + len(words) // 50 if key % 7 == 0 else 0):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["Grumbl", "snarx"]) + generate_text(rng.random(), 1) + "!",
            )
        yield key, " ".join(words)


def make_toxicity_labels(spark, keys):
    return spark.createDataFrame(
        [(key, int(key % 7 == 0)) for key in keys], "doc_id long, toxic int"
    )


def test_models_match_reference_kneser_ney_and_sum_to_one(spark):
    examples_df = spark.createDataFrame(
        [(text, index % 2) for index, text in enumerate(TEXTS)],
        "text string, group long",
    )
    ngram_counts = kneser_ney.collect_ngram_counts(
        kneser_ney.kneser_ney_counts(kneser_ney.count_ngrams(examples_df, 2))
    )
    pooled_model = kneser_ney.smooth_counts(ngram_counts.grams, ngram_counts.counts)
    expected = [reference_log_likelihood(TEXTS, word) for word in PROBES]
    assert pooled_model.log_likelihoods(pa.array(PROBES)) == pytest.approx(expected)

    ngram_counts.uses[ngram_counts.grams == int.from_bytes(b" ka "), 0] *= 50
    models = kneser_ney.fit_class_models(ngram_counts, kneser_ney.ClassPair([0], [1]))
    assert (models[0] - models[1]).log_likelihoods(pa.array(["ka"])) > 1
    for model in (pooled_model, *models):
        is_unigram = (model.grams > 0) & (model.grams < 256)
        unseen_mass = (256 - is_unigram.sum()) * np.exp(model.log_backoffs[0]) / 256
        assert np.exp(
            model.log_probabilities[is_unigram]
        ).sum() + unseen_mass == pytest.approx(1)


@pytest.mark.parametrize("huge", [False, True], ids=["broadcast", "shuffled"])
def test_ngram_pruning_preserves_log_likelihood_ratios(spark, request, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    rows = [
        (text, 2 * (key % 2) + (key % 7 == 0))
        for key, text in make_labelled_corpus(400)
    ]
    ngrams = kneser_ney.count_ngrams(
        spark.createDataFrame(rows, "text string, group long"), 4
    )
    class_pairs = [kneser_ney.ClassPair([1, 3], [0, 2]), kneser_ney.ClassPair([1], [0])]
    full_counts = kneser_ney.collect_ngram_counts(kneser_ney.kneser_ney_counts(ngrams))
    pruned_counts = kneser_ney.collect_ngram_counts(
        kneser_ney.select_discriminative_ngrams(ngrams, class_pairs)
    )
    assert len(pruned_counts.grams) < len(full_counts.grams) / 2

    seen_and_unseen_words = {
        word.strip("!")
        for _, text in make_labelled_corpus(600)
        for word in text.lower().split()
    }
    words = pa.array(
        [*seen_and_unseen_words, *PROBES, "kagrumbl", "umblka", "snarsnarx"]
    )
    for class_pair in class_pairs:
        models = (
            kneser_ney.fit_class_models(counts, class_pair)
            for counts in (full_counts, pruned_counts)
        )
        expected, actual = (
            (toxic_model - non_toxic_model).log_likelihoods(words)
            for toxic_model, non_toxic_model in models
        )
        assert expected.max() > 1 and actual == pytest.approx(expected, abs=1e-6)


def test_model_grows_with_examples_and_downsamples_when_too_large_to_broadcast(spark):
    corpus_df = documents(spark, make_labelled_corpus(700))
    labels_df = make_toxicity_labels(spark, range(100, 800))
    half_model, full_model = (
        toxicity.fit_toxicity(corpus_df, labels_df, count).contrast
        for count in (50, 100)
    )
    assert len(half_model.grams) < len(full_model.grams)
    with pytest.warns(UserWarning, match="half the examples"):
        capped_model = toxicity.fit_toxicity(
            corpus_df, labels_df, 100, max_ngrams=len(half_model.grams)
        ).contrast
    assert all(map(np.array_equal, capped_model, half_model))


def test_scores_for_unseen_and_edge_case_rows_depend_only_on_text(spark):
    rows = [*make_labelled_corpus(700), *make_edge_case_rows()]
    edge_case_labels = [(0, 0), (1, None), (None, 1), (4, 7), (105, 0), (9999, 1)]
    edge_case_labels_df = spark.createDataFrame(
        edge_case_labels, "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity(
        documents(spark, rows),
        make_toxicity_labels(spark, range(100, 500)).union(edge_case_labels_df),
        200,
    )
    scored_df = toxicity.score_toxicity(documents(spark, rows), model).select(
        "doc_id", "score"
    )
    assert_rows(
        scored_df,
        [(key, model.scores(pa.array([text or ""]))[0]) for key, text in rows],
    )
    assert scored_df.where(~col("score").between(0, 1)).isEmpty()
    non_toxic_rows = [row for row in rows if (row[0] or 0) < 100 or row[0] % 7]
    assert_rows(
        toxicity.drop_toxic(documents(spark, rows), model),
        documents(spark, non_toxic_rows),
    )


@pytest.mark.parametrize("count", [0, 3], ids=["empty tables", "one class"])
def test_scores_are_near_zero_without_toxic_examples(spark, count):
    model = toxicity.fit_toxicity(
        documents(spark, make_labelled_corpus(count)),
        make_toxicity_labels(spark, range(100, 100 + count)),
    )
    assert model.scores(pa.array(["", "grumblka snarxlo"])).max() < 0.001


def test_toxicity_scores_query_is_accurate_on_held_out_documents(spark, medium_dir):
    scores_pdf = queries.toxicity_scores(spark, medium_dir).toPandas()
    scores_pdf["toxic"] = scores_pdf.doc_id.map(
        {row["doc_id"]: row["toxic"] for row in records(medium_dir, "labels")}
    )
    assert (
        len(scores_pdf) == 1000
        and (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].dropna()
    assert (
        f1(held_out_pdf.toxic, held_out_pdf.predicted) >= 0.85
        and roc_auc(held_out_pdf.toxic, held_out_pdf.score) >= 0.9
    )


@pytest.mark.parametrize(
    "alphabet",
    [range(0x4E00, 0x5200), range(0x0E01, 0x0E2F), range(ord("a"), ord("z"))],
)
def test_unspaced_text_segmentation_is_stable_across_offsets(alphabet):
    rng = random.Random(0)
    prefix, passage, suffix = (
        "".join(map(chr, rng.choices(alphabet, k=size))) for size in (60, 1000, 30)
    )
    texts = ["", *(prefix[:shift] + passage + suffix for shift in range(60)), "a" * 200]
    words = split_normalized_words(pa.array(texts))
    segmentations = [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert [b"".join(segments).decode() for segments in segmentations] == texts
    assert max(map(len, words.spellings())) <= MAX_NORMALIZED_WORD_BYTES
    assert sum(map(len, set.intersection(*map(set, segmentations[1:-1])))) >= 0.8 * len(
        passage.encode()
    )
