"""Tests for scoring jobs and the checkpoint store."""

import csv

import numpy as np
import pytest
from pyspark.sql.functions import count

from quillcast.network.adam import Checkpoint
from quillcast.plans.features import read_test_text
from quillcast.sources import checkpoints
from quillcast.sources.tables import read_table
from quillcast.streaming.questions import stream_question_predictions
from tests import odd_tables
from tests.support import records, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        stream_question_predictions,
    ],
)
def test_scoring_raises_without_complete_checkpoint(spark, tmp_path, query):
    tables = odd_tables.build_tables()
    tables["model_weights"] = [
        row for row in tables["model_weights"] if row[1] != f"conv{row[0] - 6}_b"
    ]
    with pytest.raises(checkpoints.NoCheckpointError):
        query(spark, odd_tables.write(tmp_path, tables))


def test_save_checkpoint_overwrites_only_matching_step(spark, tmp_path):
    path = str(tmp_path / "store")
    weight_names = ["a", "b"]
    assert (
        checkpoints.find_checkpoint(checkpoints.read_store(spark, path), weight_names)
        is None
    )
    first = Checkpoint(9, {"a": np.full((2, 3), 0.1), "b": np.ones(1, np.float32)})
    second = first.after({"a": np.full((2, 3), 0.3)}, 0.01)
    for checkpoint in (
        first,
        Checkpoint(10, first.weights),
        second,
        Checkpoint(100, {"a": np.zeros((2, 3))}),
    ):
        checkpoints.save_checkpoint(spark, checkpoint, path)

    stored_df = checkpoints.read_store(spark, path)
    assert sorted(collect_rows(stored_df.groupBy("step").agg(count("*")))) == [
        (9, 2),
        (10, 2),
        (100, 1),
    ]
    restored = checkpoints.load_latest_checkpoint(stored_df, weight_names)
    np.testing.assert_equal(vars(restored), vars(second))
