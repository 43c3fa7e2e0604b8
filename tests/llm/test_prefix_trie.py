"""Tests for the conversation prefix trie and its count-min sketch. All chat turns are synthetic."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from quillcast.llm.count_min import build_count_min_sketch
from quillcast.llm.prefix_digests import compute_prefix_digests
from quillcast.llm.prefix_trie import build_prefix_trie
from quillcast.session import run_in_parallel
from tests.llm.plain_trie import (
    generate_branching_turns,
    make_conversations,
    reference_nodes,
    reference_paths,
)
from tests.support import assert_rows, collect_rows, settings

COLUMNS = "conv_id depth parent_conv_id n_convs n_children n_leaves saved_chars ends_sha256".split()
EDGE_CASE_TURNS = [
    (1000, None, "system", "first"),
    (1000, -3, "user", ""),
    (1000, -3, "user", ""),
    (1001, 5, "system", "first"),
    (1001, 9, "user", None),
    (None, 0, "user", "nobody's"),
    *(
        (key, 0, "user", "x" * 300_000 + suffix)
        for key, suffix in [(1002, "a"), (1003, "b"), (1004, "a")]
    ),
]


def build_trie_nodes(spark, rows, **options):
    return (
        build_prefix_trie(make_conversations(spark, rows), **options)
        .with_end_digests()
        .select(COLUMNS)
        .toArrow()
    )


def test_trie_matches_reference_regardless_of_sketch_size(spark):
    rows = generate_branching_turns(1, 300) + EDGE_CASE_TURNS
    for actual in run_in_parallel(
        spark,
        lambda size: build_trie_nodes(spark, rows, sketch_bytes=size),
        [1, 150, 10**6],
    ):
        assert_rows(actual, reference_nodes(reference_paths(rows)))


def test_long_and_duplicate_conversations_span_partitions_and_batches(
    spark, as_if_huge
):
    long_conversations = [
        (key, turn, "user", f"{turn}{key * (turn > 350)}")
        for key in (7000, 7001)
        for turn in range(400)
    ]
    duplicates = [(key * 700, 0, "user", "again") for key in range(11, 200)]
    rows = generate_branching_turns(2, 20) + long_conversations + duplicates
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows(
            build_trie_nodes(spark, rows), reference_nodes(reference_paths(rows))
        )
        turns_df = compute_prefix_digests(
            make_conversations(spark, rows), ["turn"]
        ).rows.where("conv_id = 7000")
        assert turns_df.select(spark_partition_id()).distinct().count() >= 3


def test_conversations_without_turns_end_at_the_root(spark):
    ids_df = spark.createDataFrame([(-9,), (3,), (3,), (None,), (50,)], "conv_id long")
    cases = [(generate_branching_turns(3, 10), ids_df), ([], ids_df), ([], None)]
    for (rows, case_ids_df), actual in zip(
        cases,
        run_in_parallel(
            spark, lambda case: build_trie_nodes(spark, case[0], ids=case[1]), cases
        ),
    ):
        assert_rows(
            actual,
            reference_nodes(
                dict.fromkeys([-9, 3, 50] if case_ids_df else [], [])
                | reference_paths(rows)
            ),
        )


def test_tied_turns_are_ordered_deterministically(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    assert sorted(
        collect_rows(build_trie_nodes(spark, rows).select(["depth", "n_convs"]))
    ) == [(0, 2), (1, 2), (2, 2)]


def test_nearly_all_unique_suffixes_skip_aggregation(spark):
    rows = [
        (key, turn, "user", f"{turn} {key * (turn > 0)}")
        for key in range(1000)
        for turn in range(4)
    ]
    trie = build_prefix_trie(make_conversations(spark, rows))
    assert trie.ends.where("shared").count() <= 3 and trie.nodes().count() == 3002


@pytest.mark.parametrize(
    ("max_bytes", "least_proved"), [(10**6, 0.98), (4000, 0.6), (1, 0)]
)
def test_sketch_never_reports_duplicate_digest_as_unique(
    spark, max_bytes, least_proved
):
    unique, duplicates = (
        [hashlib.md5(b"%d" % n).digest() for n in numbers]
        for numbers in (range(9000), range(-500, 0))
    )
    digests_df = spark.createDataFrame(
        pa.table({"digest": unique + duplicates + duplicates + duplicates[:1] * 700})
    ).repartition(5)
    sketch = build_count_min_sketch(digests_df, 10_700, max_bytes)
    assert (
        sketch.may_repeat(pa.array(duplicates)).all()
        and sketch.reached_two.nbytes <= max_bytes + 64
    )
    assert np.mean(~sketch.may_repeat(pa.array(unique))) >= least_proved
