"""Tests for phrase counts and collocations against a brute-force reference. All texts are synthetic."""

import re
import string
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from quillcast.llm import collocations, queries, queries_sql, suffix_forest
from quillcast.llm.collocations import mine_collocations
from quillcast.llm.suffix_forest import Suffixes, phrase_counts
from quillcast.session import run_in_parallel
from tests.llm import made_up
from tests.support import assert_rows

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
LANGUAGES = ["en", None, "und", "a b\n"]
TEXTS = [
    *made_up.EDGE_CASE_TEXTS,
    *["New York City, NEW\tyork  Times! Élan vital élan VITAL\vnew\fyork\xa0new york"]
    * 12,
    "go " * 3000,
    *(
        f"{made_up.generate_text(seed, 60)}. all rights reserved here: {made_up.generate_text(seed % 3, 9)}"
        for seed in range(80)
    ),
]
ROWS = [*enumerate(TEXTS), (13, TEXTS[13])]


def corpus(spark, rows=ROWS):
    return made_up.documents(spark, rows).withColumns(
        {
            "lang": lit(LANGUAGES)[(col("doc_id") % 4).cast("int")],
            "phrase": lit(1),
            "count": lit("x"),
        }
    )


def reference_counts(max_words):
    counts = Counter()
    for doc_id, text in ROWS:
        lang = LANGUAGES[doc_id % 4] or "und"
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", segment)
            for start in range(len(words)):
                counts.update(
                    (lang, tuple(words[start : start + n]))
                    for n in range(min(max_words, len(words) - start) + 1)
                )
    return counts


def reference_collocations(max_words, min_count, nested_percent, top):
    freq, rows = reference_counts(max_words), []
    candidates = {
        (lang, words): count
        for (lang, words), count in freq.items()
        if len(words) > 1 and count >= min_count
    }
    nested = {
        (lang, words[start:end])
        for (lang, words), outer_count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + 1)
        if end - start < len(words)
        and 100 * outer_count >= nested_percent * freq[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - nested:
        count, splits = freq[lang, words], [
            (k, freq[lang, words[:k]], freq[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, _, left, right = min(
            (10**6 * count * count // (left * right), k, left, right)
            for k, left, right in splits
        )
        rows.append((lang, " ".join(words), count, left, right, freq[lang, ()], score))
    rows.sort(key=lambda row: (-row[6], -row[2], row[1].encode()))
    by_language = [
        [row for row in rows if row[0] == lang][:top]
        for lang in {row[0] for row in rows}
    ]
    return [
        (row[0], rank, *row[1:])
        for top_rows in by_language
        for rank, row in enumerate(top_rows, 1)
    ]


def test_phrase_counts_are_independent_of_budget(spark):
    cases = [(2, 1, 200_000), (3, 3, 10**9), (3, 3, 100_000), (5, 2, 300_000)]
    results = run_in_parallel(
        spark, lambda case: phrase_counts(corpus(spark), *case).toArrow(), cases
    )
    for (max_words, min_count, _), actual in zip(cases, results):
        counts = reference_counts(max_words).items()
        assert_rows(
            actual,
            [
                (lang, " ".join(w), len(w), n)
                for (lang, w), n in counts
                if n >= min_count or not w
            ],
        )


def test_collocations_match_reference(spark, monkeypatch):
    monkeypatch.setattr(collocations, "_HEATS_PER_FINAL", 4)
    cases = [(3, 3, 50, 20), (4, 2, 80, 10_000)]
    results = run_in_parallel(
        spark,
        lambda case: mine_collocations(corpus(spark), *case, 400_000).toArrow(),
        cases,
    )
    for case, actual in zip(cases, results):
        assert_rows(actual, reference_collocations(*case))


def test_top_none_returns_all_collocations_unranked(spark, as_if_huge):
    expected = [
        (lang, *rest) for lang, _, *rest in reference_collocations(3, 3, 50, None)
    ]
    assert_rows(mine_collocations(corpus(spark), min_count=3, top=None), expected)


def test_input_without_words_returns_no_rows(spark):
    dfs = [corpus(spark, []), made_up.documents(spark, [(1, None), (None, " .\n")])]
    assert run_in_parallel(spark, lambda df: mine_collocations(df).count(), dfs) == [
        0,
        0,
    ]


def test_frequent_prefixes_are_extended_until_groups_fit_budget(spark):
    text = " ".join(
        f"of the {word}" for word in made_up.generate_text(1, 20_000).split()
    )
    batch = pa.record_batch({"lang": ["en"], "text": [text]})
    plan = suffix_forest.partition_prefixes(
        spark.createDataFrame(pa.table(batch)), 3, 500_000
    )
    suffixes = Suffixes.of_texts(batch, 3)
    groups, depths = plan.route(suffixes)
    loads = np.bincount(groups, suffixes.weights())
    assert (
        set(depths) == {1, 2, 3}
        and len(loads) == plan.groups <= 1.3 * loads.sum() / 500_000
    )
    assert (
        loads[np.unique(groups[depths < 3])].max() <= 500_000 and loads.max() < 650_000
    )


@given(st.lists(st.integers(0, 100)))
def test_bin_packing_respects_budget_and_bounds_group_count(weights):
    groups = suffix_forest.pack_by_weight(np.array(weights, np.int64), 100)
    loads = np.bincount(groups, weights)
    assert (loads <= 100).all() and len(loads) <= 2 * sum(weights) // 100 + 1


def test_suffixes_sort_correctly_when_packed_key_overflows():
    symbols = (
        np.random.default_rng(0).choice([0, 1, 2**31 - 1], (5, 500)).astype(np.int32)
    )
    assert symbols.T[suffix_forest._lexical_order(symbols)].tolist() == sorted(
        symbols.T.tolist()
    )


@pytest.mark.parametrize("a", [10, 3_037_000_501, 10**15 + 1])
def test_scores_are_exact_beyond_64_bits(spark, a):
    score = collocations.cohesion(lit(a), lit(a + 1), lit(a))
    assert spark.range(1).select(score).first()[0] == 10**6 * a // (a + 1)


def test_top_collocations_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries_sql.TOP_COLLOCATIONS))
    actual = queries.top_collocations(spark, medium_dir)
    assert actual.columns == expected.column_names and len(expected) > 500
    assert_rows(actual, expected)
