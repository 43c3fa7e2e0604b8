"""Test malformed quoting, filters and input order in the CSV reader. The malformed records are synthetic."""

import random
import warnings

import pytest
from pyspark.sql.functions import col, substring_index
from quillcast.schemas import QUESTIONS, WEEKLY_LABELS
from quillcast.sources.csv_records import read_records, split_records
from tests.support import (
    assert_rows,
    physical_plan,
    records,
    settings,
    small_split_config,
)

HEADER = "qid,question_text,target"


def end_of_strict_record(text: str, start: int) -> int | None:
    """Scan the record at ``start`` character by character. Return its end offset, or None if it violates RFC 4180."""
    state = "field"
    for offset in range(start, len(text)):
        char = text[offset]
        if state == "quoted":
            state = "quote" if char == '"' else state
        elif char == "\n" or text[offset : offset + 2] == "\r\n":
            return offset
        elif char == ",":
            state = "field"
        elif (char == '"') == (state == "plain") and state != "field":
            return None
        else:
            state = "quoted" if char == '"' else "plain"
    return None if state == "quoted" else len(text)


def plain_records(text: str) -> list[str]:
    raw_records, start = [], 0
    while start < len(text):
        end = end_of_strict_record(text, start)
        if end is None:
            end = start + len(text[start:].partition("\n")[0].removesuffix("\r"))
        raw_records.append(text[start:end])
        start = (text + "\n").index("\n", end) + 1
    return list(filter(None, raw_records))


def generate_malformed_files(seed: int) -> list[str]:
    rng = random.Random(seed)
    fragments = ["a", "é", '"', '""', ",", ',"', '",', "\n", "\r\n", "b\nb\nb\n"]
    weights_per_file = ([rng.random() ** 2 for _ in fragments] for _ in range(14))
    return [
        "".join(rng.choices(fragments, weights, k=rng.randrange(150)))
        for weights in weights_per_file
    ]


@pytest.mark.parametrize(
    ("split_bytes", "batch_rows"), [(41, 3), (160, 1), (10**6, 5), (10**6, 10_000)]
)
def test_read_records_matches_sequential_reader_on_malformed_files(
    spark, tmp_path, split_bytes, batch_rows
):
    bodies = [
        *generate_malformed_files(split_bytes + batch_rows),
        '"a' + "\n" * 100 + 'b"\nc',
        '"\n' * 61,
    ]
    for file_no, body in enumerate(bodies):
        (tmp_path / f"{file_no:02}").write_bytes(body.encode())
    expected = [
        (f"{file_no:02}", *entry)
        for file_no, body in enumerate(bodies)
        for entry in enumerate(plain_records(body))
    ]
    assert sum("\n" in record for *_, record in expected) > 35
    with settings(
        spark,
        small_split_config(split_bytes)
        | {"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)},
    ):
        records_df = read_records(spark, str(tmp_path)).rows
        records_df = records_df.select(
            "position", substring_index("file", "/", -1), "record_no", "record"
        )
        assert_rows(
            records_df, [(position, *row) for position, row in enumerate(expected)]
        )


def test_split_records_matches_sequential_reader(spark):
    bodies = [body for seed in range(20) for body in generate_malformed_files(seed)]
    bodies_df = spark.createDataFrame(list(enumerate(bodies)), "id int, body string")
    assert_rows(
        bodies_df.select("id", split_records(col("body"))),
        enumerate(map(plain_records, bodies)),
    )


def test_single_line_records_avoid_python_udf_and_shuffle(spark, tmp_path):
    lines = [
        HEADER,
        *(f'{qid},"a, b",0' for qid in range(300)),
        'x,"stray',
        'y,5" nails,1',
    ]
    (tmp_path / "a.csv").write_text("\r\n".join(lines) + "\n\n")
    (tmp_path / "b.csv").write_text(HEADER)
    with settings(spark, small_split_config(700)):
        records_df = read_records(spark, str(tmp_path)).rows.select(
            "position", "record"
        )
        assert "Arrow" not in physical_plan(
            records_df
        ) and "hashpartitioning" not in physical_plan(records_df)
        assert_rows(records_df, enumerate([*lines, HEADER]))
