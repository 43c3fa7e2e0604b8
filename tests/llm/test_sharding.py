"""Tests for balanced sharding that keeps each group in a single shard."""

import random
import zlib

import numpy as np

from quillcast.llm import queries
from quillcast.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.llm.made_up import documents, make_edge_case_rows, generate_text
from tests.support import assert_rows, records


def compute_shard_loads(sizes, num_shards):
    return np.bincount(
        partition_by_differencing(sizes, [0] * num_shards), sizes, num_shards
    )


def test_differencing_on_textbook_example():
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], 2)) == [14, 16]
    assert sorted(compute_shard_loads([8, 7, 6, 5, 4], 3)) == [8, 11, 11]
    assert partition_by_differencing([3, 3], [0, 9, 3]) in ([0, 0], [0, 2], [2, 0])


def test_differencing_matches_naive_reference():
    for num_shards in range(2, 9):
        sizes = random.Random(num_shards).sample(range(1, 10**9), 20 * num_shards)
        partitions = [[size] + [0] * (num_shards - 1) for size in sizes]
        while len(partitions) > 1:
            *partitions, left, right = sorted(partitions, key=np.ptp)
            partitions.append(
                list(map(sum, zip(sorted(left), sorted(right, reverse=True))))
            )
        assert sorted(compute_shard_loads(sizes, num_shards)) == sorted(partitions[0])


def test_differencing_balances_better_than_greedy_assignment():
    sizes = random.Random(0).choices(range(10**5, 10**6), k=1000)
    greedy_loads = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.argmin()] += size
    assert np.ptp(compute_shard_loads(sizes, 8)) * 10 < np.ptp(greedy_loads)


def test_blockwise_assignment_compensates_for_skewed_group(spark, as_if_huge):
    rows = [
        (
            key,
            (
                generate_text("hot", 60)
                if key % 3 == 0
                else generate_text(key, 1 + key % 120)
            ),
        )
        for key in range(3000)
    ]
    sharded_df = assign_shards(documents(spark, rows), 4, block_groups=400)
    sharded_pdf = sharded_df.toPandas()
    (hot_shard,) = sharded_pdf[sharded_pdf.doc_id % 3 == 0].shard.unique()
    other_loads = (
        sharded_pdf[sharded_pdf.shard != hot_shard].groupby("shard")["size"].sum()
    )
    assert (
        (sharded_pdf.shard == hot_shard).sum() == 1000
        and len(other_loads) == 3
        and np.ptp(other_loads) <= 10
    )
    assert_rows(
        assign_shards(documents(spark, rows[::-1]).repartition(5), 4, block_groups=400),
        sharded_df,
    )


def test_edge_case_rows_are_written_with_all_columns(spark, tmp_path):
    write_shards(documents(spark, make_edge_case_rows()), f"{tmp_path}/shards", 3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    expected = [
        (key, text, len((text or "").encode()) + 1, "other", 1)
        for key, text in make_edge_case_rows()
    ]
    assert_rows(written_df.select("doc_id", "text", "size", "group", "`a.b`"), expected)
    written_pdf = written_df.toPandas()
    assert (written_pdf.fillna({"text": ""}).groupby("text").shard.nunique() == 1).all()
    assert all(
        sorted(shard.slot) == list(range(len(shard)))
        for _, shard in written_pdf.groupby("shard")
    )
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_balanced_shards_query(spark, small_dir):
    texts = {
        row["doc_id"]: row["text"].encode() for row in records(small_dir, "documents")
    }
    result_df = queries.balanced_shards(spark, small_dir)
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "bytes", None)
        for key, text in texts.items()
    ]
    assert_rows(result_df.drop("shard", "slot"), expected)
    result_pdf = result_df.toPandas().sort_values("doc_id")
    assert (result_pdf.slot == result_pdf.groupby("shard").cumcount()).all()
    assert (result_pdf.groupby("text_crc32").shard.nunique() == 1).all()
    assert np.ptp(np.bincount(result_pdf.shard, result_pdf["size"], 8)) < 20
