"""Tests for detecting toxic phrases made of non-toxic words. All texts and "insults" are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quillcast.llm import kneser_ney, phrase_models, queries, toxicity
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, generate_text

# Both lists use the same words, and the non-toxic list contains both bigrams of the toxic trigram.
TOXIC_PHRASES = ["go jump lake", "jump", "soup head"]
NON_TOXIC_PHRASES = ["go jump", "jump lake", "soup", "head"]


def is_toxic(key):
    return key % 4 == 0


def worded(key):
    rng = random.Random(key)
    words = generate_text(key, rng.randrange(20, 80)).split()
    phrases = TOXIC_PHRASES if is_toxic(key) else NON_TOXIC_PHRASES
    for position, phrase in zip(rng.sample(range(len(words)), len(phrases)), phrases):
        words[position] += f" {phrase}"
    return " ".join(words)


def reference_log_likelihood_ratios(texts_by_class, char_models, probes):
    """Return the overrepresented phrases and length-normalized log-likelihood ratios under pruned word-level Kneser-Ney."""

    def extract_ngrams(text):
        words = text.split()
        return [
            tuple(words[start : start + size])
            for size in range(4)
            for start in range(len(words) - size + 1)
        ]

    term_freqs = [
        Counter(phrase for text in texts for phrase in extract_ngrams(text))
        for texts in texts_by_class
    ]
    toxic_doc_freq, non_toxic_doc_freq = (
        Counter(phrase for text in texts for phrase in set(extract_ngrams(text)))
        for texts in texts_by_class
    )

    def is_overrepresented(phrase):
        prior = max(
            (toxic_doc_freq[part] + 0.5)
            / (toxic_doc_freq[part] + non_toxic_doc_freq[part] + 1)
            for part in ((), phrase[1:], phrase[:-1])
        )
        total = toxic_doc_freq[phrase] + non_toxic_doc_freq[phrase]
        null_rate = 3 * prior / (1 + 2 * prior)
        cells = [
            (toxic_doc_freq[phrase], null_rate),
            (non_toxic_doc_freq[phrase], 1 - null_rate),
        ]
        g_statistic = 2 * sum(
            observed * math.log(observed / total / expected_rate)
            for observed, expected_rate in cells
            if observed
        )
        return (
            toxic_doc_freq[phrase] >= 8
            and toxic_doc_freq[phrase] > null_rate * total
            and g_statistic >= 10.83
        )

    overrepresented = [
        phrase
        for phrase in toxic_doc_freq
        if len(phrase) > 1 and is_overrepresented(phrase)
    ]

    def probability(phrase, class_index):
        if len(phrase) == 1:
            return math.exp(
                char_models[class_index].log_likelihoods(pa.array(phrase))[0]
            )
        continuations = [
            ngram
            for ngram in overrepresented
            if ngram[:-1] == phrase[:-1] and term_freqs[class_index][ngram]
        ]
        discounted_probs = {
            ngram: (term_freqs[class_index][ngram] - 0.75)
            / term_freqs[class_index][phrase[:-1]]
            for ngram in continuations
        }
        return discounted_probs.get(phrase, 0) + (
            1 - sum(discounted_probs.values())
        ) * probability(phrase[1:], class_index)

    def log_likelihood_ratio(words):
        ngrams = [
            tuple(words[max(0, end - 3) : end]) for end in range(1, len(words) + 1)
        ]
        return sum(
            math.log(probability(ngram, 0) / probability(ngram, 1)) for ngram in ngrams
        ) / (len(words) + 50)

    return sorted(overrepresented), [
        log_likelihood_ratio(probe.split()) for probe in probes
    ]


def test_toxic_phrases_are_detected_and_scores_match_reference(spark):
    examples = [(key, worded(key)) for key in range(400)]
    duplicates = [(key, worded(0)) for key in range(400, 600, 4)]
    labels_df = spark.createDataFrame(
        [(key, int(is_toxic(key))) for key in range(600)], "doc_id long, toxic int"
    )
    model = toxicity.fit_toxicity(documents(spark, examples + duplicates), labels_df)
    held_out_scores = enumerate(
        model.scores(pa.array(map(worded, range(2000, 2400)))).tolist(), 2000
    )
    assert [
        (key, score)
        for key, score in held_out_scores
        if (score >= 0.3) != is_toxic(key)
    ] == []

    examples_df = spark.createDataFrame(
        [(text, int(is_toxic(key))) for key, text in examples],
        "text string, group long",
    )
    ngram_counts = kneser_ney.collect_ngram_counts(
        kneser_ney.kneser_ney_counts(kneser_ney.count_ngrams(examples_df, 2))
    )
    texts_by_class = [
        [text for key, text in examples if is_toxic(key) == label]
        for label in (True, False)
    ]
    probes = [
        *map(worded, range(2000, 2008)),
        "",
        "go jump",
        "lake",
        "soup",
        "head",
        "soup head soup head go",
    ]
    overrepresented, log_ratios = reference_log_likelihood_ratios(
        texts_by_class,
        kneser_ney.fit_class_models(ngram_counts, kneser_ney.ClassPair([1], [0])),
        probes,
    )
    assert overrepresented == [("go", "jump", "lake"), ("soup", "head")]
    expected = 1 / (1 + np.exp(-model.slope * np.array(log_ratios) - model.intercept))
    assert model.scores(pa.array(probes)) == pytest.approx(expected, abs=1e-5)
    assert np.isfinite(model.scores(pa.array(EDGE_CASE_TEXTS[1:]))).all()

    boundary_score = float(model.scores(pa.array(["soup head"]))[0])
    single_doc_df = documents(spark, [(1, "Soup, head!")])
    assert [
        toxicity.drop_toxic(single_doc_df, model, threshold).count()
        for threshold in (boundary_score, math.nextafter(boundary_score, 2))
    ] == [0, 1]


def test_phrase_counting_runs_one_task_per_core_regardless_of_partition_count(
    spark, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    task_count = spark.sparkContext.accumulator(0)
    original_slices = phrase_models._slices
    monkeypatch.setattr(
        phrase_models,
        "_slices",
        lambda batches: task_count.add(1) or original_slices(batches),
    )
    texts_df = spark.range(100 * num_cores, numPartitions=4 * num_cores).selectExpr(
        "'soup soup head' AS text", "id % 2 AS group"
    )
    vocabulary = phrase_models.Vocabulary(
        pa.array([b"head", b"soup"]), np.array([1, 2])
    )
    counts_df = phrase_models._count_phrase_occurrences(
        texts_df, vocabulary, np.array([0, 1, 2]), groups=2
    )
    group_size = 50 * num_cores
    assert sorted(counts_df.collect()) == [
        (word_id, group_size, group_size, word_id * group_size, word_id * group_size)
        for word_id in range(3)
    ]
    assert task_count.value == num_cores


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    keys, results = list(range(300)), []
    held_out = [zlib.crc32(str(key).encode()) % 4 == 2 for key in keys]
    for flip_labels in (False, True):
        (data_dir := tmp_path / str(flip_labels)).mkdir()
        labels = [
            int(is_toxic(key) != (flip_labels and is_held_out))
            for key, is_held_out in zip(keys, held_out)
        ]
        pq.write_table(
            pa.table({"doc_id": keys, "text": list(map(worded, keys))}),
            data_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": keys, "toxic": labels}), data_dir / "labels.parquet"
        )
        results.append(sorted(queries.toxicity_scores(spark, str(data_dir)).collect()))
    assert results[0] == results[1]
    assert [(row.held_out, row.predicted) for row in results[0]] == list(
        zip(held_out, map(is_toxic, keys))
    )
