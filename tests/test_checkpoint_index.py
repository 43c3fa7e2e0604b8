"""Test checkpoint store indexing and retention."""

from dataclasses import replace

import numpy as np
import pytest

from quillcast.network.adam import Checkpoint
from quillcast.sources import checkpoints, storage
from quillcast.sources.checkpoints import (
    SettingsChangedError,
    read_latest,
    read_store,
    resume,
    save_checkpoint,
)
from tests.support import collect_rows

NAMES = ["a", "b"]


def make_checkpoint(step: int) -> Checkpoint:
    return Checkpoint(step, {name: np.full(2, step, np.float32) for name in NAMES})


def stored_steps(spark, path) -> list[int]:
    return [
        step
        for (step,) in collect_rows(
            checkpoints.find_complete_steps(read_store(spark, str(path)), NAMES)
        )
    ]


def test_resume_reads_only_latest_checkpoint(spark, tmp_path):
    for step in (1, 2):
        save_checkpoint(spark, make_checkpoint(step), str(tmp_path))
    # Instead of writing thousands of older checkpoints, use directories that would fail partition discovery and reads.
    for partition_dir in (tmp_path / "step=1", tmp_path / "step=0" / "deeper=0"):
        partition_dir.mkdir(parents=True, exist_ok=True)
        (partition_dir / "part-spoilt.parquet").write_text("not Parquet")
    np.testing.assert_equal(
        vars(resume(spark, make_checkpoint(0), str(tmp_path))), vars(make_checkpoint(2))
    )
    assert all(
        "/step=2/" in file
        for file in read_latest(spark, str(tmp_path), NAMES).inputFiles()
    )


def test_retains_only_latest_checkpoints(spark, tmp_path):
    for step in (10, 20, 30, 40, 40, 50):
        save_checkpoint(spark, make_checkpoint(step), str(tmp_path), keep=3)
    assert stored_steps(spark, tmp_path) == [50, 40, 30]
    assert (
        len(list(tmp_path.glob("*/step=*"))) == 3
        and resume(spark, make_checkpoint(0), str(tmp_path)).step == 50
    )
    with pytest.raises(SettingsChangedError, match="number of saves"):
        save_checkpoint(spark, make_checkpoint(60), str(tmp_path))


@pytest.mark.parametrize("keep", [0, 2])
def test_resume_skips_checkpoint_when_index_write_fails(spark, tmp_path, keep):
    path = str(tmp_path)
    original_write_note = storage.write_note
    for step in (1, 2):
        save_checkpoint(spark, make_checkpoint(step), path, keep)

    def crash_on_third_step(spark, note_path, text):
        original_write_note(spark, note_path, text[:20] if "[3," in text else text)
        if "[3," in text:
            raise OSError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_note", crash_on_third_step)
        save_checkpoint(spark, make_checkpoint(3), path, keep)
    assert resume(spark, make_checkpoint(0), path).step == 2
    save_checkpoint(spark, make_checkpoint(3), path, keep)
    assert (
        resume(spark, make_checkpoint(0), path).step == 3
        and stored_steps(spark, path) == [3, 2, 1][: keep or None]
    )


def test_resume_skips_checkpoint_with_missing_file(spark, tmp_path):
    for step in (1, 2):
        save_checkpoint(spark, make_checkpoint(step), str(tmp_path))
    next((tmp_path / "step=2").glob("part-*")).unlink()
    assert resume(spark, make_checkpoint(0), str(tmp_path)).step == 1


def test_resume_scans_store_when_index_is_missing(spark, tmp_path):
    source_path = f"{tmp_path}/source"
    target_path = f"{tmp_path}/copy"
    save_checkpoint(spark, make_checkpoint(7), source_path)
    save_checkpoint(spark, make_checkpoint(1), target_path)
    checkpoints.save_tensors(read_store(spark, source_path), target_path)
    assert (
        not checkpoints.list_indexed_checkpoints(spark, target_path)
        and resume(spark, make_checkpoint(0), target_path).step == 7
    )


def test_slot_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "slot=0").mkdir()
    (tmp_path / "slot=0" / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        save_checkpoint(spark, make_checkpoint(1), str(tmp_path), keep=2)
    assert (tmp_path / "slot=0" / "notes.txt").exists()


@pytest.mark.parametrize("value", [np.nan, np.inf, 1e30])
def test_non_finite_values_are_not_applied_or_saved(spark, tmp_path, value):
    with np.errstate(all="ignore"):
        updated = make_checkpoint(1).after(
            {"a": np.ones(2, np.float32), "b": np.full(2, value, np.float32)}, 0.1
        )
    np.testing.assert_equal(vars(updated), vars(replace(make_checkpoint(1), step=2)))
    with pytest.raises(ValueError, match="not finite"):
        save_checkpoint(
            spark, Checkpoint(1, {"a": np.array([value * 1e300])}), str(tmp_path)
        )
