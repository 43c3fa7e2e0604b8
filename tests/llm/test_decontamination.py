"""Tests for latent space fitting and benchmark leak detection."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from quillcast.llm import decontamination, latent_space, queries
from quillcast.llm.decontamination import (
    Item,
    LeakSearchConfig,
    ShortItemsWarning,
    drop_contaminated,
    find_leaks,
)
from quillcast.llm.words import split_search_terms
from quillcast.session import run_in_parallel
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    reference_edit_distance,
    generate_text,
    replace_random_words,
)
from tests.support import assert_rows, physical_plan, records

ITEMS = [generate_text(f"item {item_id}", 14 + item_id % 45) for item_id in range(240)]


def benchmark(spark, rows):
    return spark.createDataFrame(
        rows, "item_id long, text string, answer string"
    ).withColumn("block", lit("other"))


def embed_passage(passage, seed):
    return f"{generate_text(seed, seed % 70)} {passage} {generate_text(-seed, 40)}"


@given(
    st.lists(st.integers(1, 4), min_size=1, max_size=80),
    st.lists(st.integers(1, 5), max_size=30),
)
def test_longest_common_subsequence_matches_reference(item, span):
    expected = (
        len(item) + len(span) - reference_edit_distance(item, span, substitution=2)
    ) // 2
    assert Item(item, [], np.ones(6)).common_subsequence(span) == expected


def test_randomised_svd_finds_top_singular_vectors_of_tf_idf_matrix(spark):
    texts = [
        replace_random_words(generate_text(f"topic {seed % 5}", 32), seed, 0.2)
        for seed in range(300)
    ]
    terms = latent_space.TermIndex(split_search_terms(pa.array(texts)).distinct)
    docs = documents(spark, enumerate(texts))
    counts = np.array(
        [
            np.bincount(row, minlength=terms.size)
            for row in terms.passages(pa.array(texts)).terms()
        ]
    )
    idf, n_passages = latent_space.compute_idf(docs, terms)
    assert n_passages == 300 and idf[1:] == pytest.approx(
        np.log(302 / (1 + (counts > 0).sum(axis=0)))[1:], rel=1e-5
    )

    matrix = counts * idf / np.linalg.norm(counts * idf, axis=1, keepdims=True)
    passages = latent_space.passage_rows(docs, terms).withColumn("weight", lit(1.0))
    singular_vectors = latent_space.right_singular_vectors(
        passages, idf, rank=5, power_steps=1
    )
    expected = np.sqrt(np.linalg.eigvalsh(matrix @ matrix.T)[:-6:-1])
    assert np.linalg.norm(matrix @ singular_vectors, axis=0) == pytest.approx(
        expected, rel=1e-3
    )


def test_latent_space_is_fitted_on_all_passages(spark, monkeypatch):
    original_fit = decontamination.right_singular_vectors
    input_stats = []

    def spy_fit(df, *args):
        input_stats.append(
            tuple(df.agg(F.count("*"), F.round(F.sum("weight"), 9)).first())
        )
        return original_fit(df, *args)

    monkeypatch.setattr(decontamination, "right_singular_vectors", spy_fit)
    docs = spark.range(70_000).selectExpr(
        "id AS doc_id", "concat('word', id % 97, ' other', id % 89) AS text"
    )
    assert find_leaks(docs, benchmark(spark, [(1, ITEMS[0], None)])).collect() == []
    assert input_stats == [(70_001, 2.0)]


def test_fit_uses_one_python_worker_per_core(spark, monkeypatch):
    original_gram_product = latent_space._gram_product
    plans = []

    def spy_gram_product(df, *args):
        plans.append(physical_plan(df))
        return original_gram_product(df, *args)

    monkeypatch.setattr(latent_space, "_gram_product", spy_gram_product)
    leaks = find_leaks(
        documents(spark, [(1, embed_passage(ITEMS[9], 5))]),
        benchmark(spark, [(9, ITEMS[9], None)]),
    )
    assert_rows(leaks.select("doc_id", "item_id"), [(1, 9)])
    assert len(plans) == 1 and "Arrow" not in plans[0] and "Python" not in plans[0]


def test_distributed_gram_product_matches_dense_product(spark):
    rng = np.random.default_rng(0)
    terms = rng.zipf(1.3, (700, 32)).astype(np.int32) % 300
    weights = rng.random(700)
    idf = rng.random(300, np.float32) * (np.arange(300) > 0)
    basis = rng.standard_normal((300, 6), np.float32)
    passages = spark.createDataFrame(
        zip(map(bytes, terms), weights.tolist()), "terms binary, weight double"
    )
    matrix = np.array([np.bincount(row, minlength=300) for row in terms]) * idf
    matrix *= (np.sqrt(weights) / np.linalg.norm(matrix, axis=1))[:, None]
    assert latent_space._gram_product(passages, idf, basis) == pytest.approx(
        matrix.T @ matrix @ basis, abs=1e-4
    )


def test_retrieval_reaches_95_percent_recall_without_false_positives(spark):
    noise_rates = (0, 0.15, 0.3)
    injected = {
        key: embed_passage(
            replace_random_words(ITEMS[key % 240], key, noise_rates[key // 240]), key
        )
        for key in range(720)
    }
    clean = {
        key: embed_passage(" ".join(ITEMS[key % 240].split()[3:8]), key)
        for key in range(1000, 1600)
    }
    items = benchmark(
        spark, [(item_id, text, None) for item_id, text in enumerate(ITEMS)]
    )
    leaks = find_leaks(documents(spark, (injected | clean).items()), items)
    actual = {(row.doc_id, row.item_id) for row in leaks.collect()}

    def is_leak(key):
        item = ITEMS[key % 240].split()
        words = injected[key].split()
        return (
            len(item) + len(words) - reference_edit_distance(item, words, 2)
        ) // 2 >= max(10, 0.6 * len(item))

    expected = {(key, key % 240) for key in injected if is_leak(key)}
    assert {(key, key) for key in range(240)} <= actual <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_handles_answers_quotes_and_edge_cases_across_multiple_blocks(spark):
    question, answer = ITEMS[40], "zork 42"
    words = question.split()
    partial_match = " ".join(
        word if index % 6 < 3 else f"other{index}" for index, word in enumerate(words)
    )
    leaks = [
        (20, embed_passage(f"{partial_match}. Answer: Zork, 42", 1)),
        (21, embed_passage(" ".join(words[5:25]), 2)),
        (22, f"{EDGE_CASE_TEXTS[-1]} {' | '.join(ITEMS[3].upper().split())}"),
        *[(None, question)] * 2,
    ]
    clean = [
        *make_edge_case_rows(),
        (30, embed_passage(partial_match, 1)),
        (31, embed_passage(answer, 3)),
    ]
    items = benchmark(
        spark,
        [
            *[(1, question, answer)] * 2,
            (2, ITEMS[3], None),
            (3, None, None),
            (None, "?", ""),
        ],
    )
    docs = documents(spark, leaks + clean)
    config = LeakSearchConfig(block_bytes=300)
    actual, decontaminated = run_in_parallel(
        spark, lambda job: job(docs, items, config), [find_leaks, drop_contaminated]
    )
    expected = [
        (20, 1, True),
        (21, 1, False),
        (22, 2, True),
        (None, 1, False),
        (None, 1, False),
    ]
    assert_rows(actual.select("doc_id", "item_id", "answer_found"), expected)
    assert_rows(decontaminated, documents(spark, clean))


def test_corpus_scan_count_is_independent_of_benchmark_size(spark):
    items = [
        (item_id, generate_text(f"many {item_id}", 20 + item_id % 80), None)
        for item_id in range(14_000)
    ]
    leaks = [
        (key, embed_passage(replace_random_words(text, key, 0.15 * (key % 2)), key))
        for key, text, _ in items[::35]
    ]
    docs = documents(
        spark,
        [*leaks, *[(key, generate_text(key, 150)) for key in range(20_000, 20_400)]],
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    tracked_docs = docs.select("doc_id", "text").mapInArrow(
        count_rows, "doc_id long, text string"
    )
    for size in (10, len(items)):
        rows_read.value = 0
        actual = {
            (row.doc_id, row.item_id)
            for row in find_leaks(
                tracked_docs, benchmark(spark, items[:size])
            ).collect()
        }
        assert rows_read.value == 3 * 800
    assert actual <= {(key, key) for key, _ in leaks} and len(actual) >= 0.98 * len(
        leaks
    )


def test_verification_resolves_term_hash_collisions(spark):
    items = benchmark(
        spark, [(item_id, text, None) for item_id, text in enumerate(ITEMS)]
    )
    docs = documents(
        spark,
        [
            (key, embed_passage(replace_random_words(ITEMS[key], key, 0.1), key))
            for key in range(15, 45)
        ],
    )
    unhashed, hashed = (
        find_leaks(docs, items, LeakSearchConfig(listed_words=vocab_size))
        for vocab_size in (10_000, 50)
    )
    assert_rows(
        hashed.select("doc_id", "item_id"), [(key, key) for key in range(15, 45)]
    )
    assert_rows(
        hashed.select("doc_id", "answer_found"),
        unhashed.select("doc_id", "answer_found"),
    )

    words = split_search_terms(pa.array(ITEMS))
    terms = latent_space.TermIndex(words.distinct[:50])
    refined_terms, column_map = terms.refined(words)
    assert (
        len(set(terms.columns(words)))
        < len(set(refined_terms.columns(words)))
        == len(words.distinct)
    )
    assert np.array_equal(
        column_map[refined_terms.columns(words)], terms.columns(words)
    )


def generate_unspaced_text(seed, length):
    """Generate random Chinese characters for an even seed, or Thai characters for an odd seed."""
    alphabet = [
        chr(code)
        for code in (range(0x0E01, 0x0E2F) if seed % 2 else range(0x4E00, 0x5600))
    ]
    weights = [1 / (rank + 5) for rank in range(len(alphabet))]
    return "".join(
        random.Random(f"{seed} {length}").choices(alphabet, weights, k=length)
    )


def test_unspaced_text_segmentation_is_lossless_and_preserves_text_boundaries():
    texts = [
        generate_unspaced_text(0, 41),
        "",
        f"{generate_unspaced_text(1, 60)}x{'Y' * 99}",
        f"é{generate_unspaced_text(2, 1)}",
        generate_unspaced_text(4, 30),
    ]
    words = split_search_terms(pa.array(["skipped", *texts])[1:])
    tokens = [
        [words.spellings()[code].decode() for code in codes]
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]
    assert list(map("".join, tokens)) == [text.lower() for text in texts]
    assert (
        12 < len(tokens[0]) < 30
        and tokens[2][-1] == "x" + "y" * 99
        and len(tokens[3]) == 2
    )


def test_items_without_spaces_are_found_at_any_offset(spark):
    items = [
        (item_id, generate_unspaced_text(item_id, 100), None) for item_id in range(100)
    ]
    leaks = [
        (
            key,
            generate_unspaced_text(key + 200, 3 * key + 1)
            + text
            + generate_unspaced_text(key + 400, 150),
        )
        for key, text, _ in items
    ]
    clean = [(key, generate_unspaced_text(key, 500)) for key in range(1000, 1200)]
    docs = documents(spark, [*leaks, *clean, (5000, "we are")])
    with pytest.warns(ShortItemsWarning, match=r"\[777\]"):
        actual = find_leaks(docs, benchmark(spark, [*items, (777, "are", None)]))
    actual = {(row.doc_id, row.item_id) for row in actual.collect()}
    assert actual <= {(key, key) for key in range(100)} and len(actual) >= 98


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            documents(spark, []), benchmark(spark, [(1, ITEMS[0], None)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, ITEMS[0])]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_benchmark_leaks_matches_substring_search(spark, medium_dir):
    def extract_letters(text):
        return "".join(filter(str.isalpha, text.casefold()))

    items = [extract_letters(row["text"]) for row in records(medium_dir, "benchmark")]
    texts = {
        row["doc_id"]: extract_letters(row["text"])
        for row in records(medium_dir, "documents")
    }
    counts = {key: sum(item in text for item in items) for key, text in texts.items()}
    assert any(counts.values())
    result = queries.benchmark_leaks(spark, medium_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(result, [(key, count > 0, count) for key, count in counts.items()])
