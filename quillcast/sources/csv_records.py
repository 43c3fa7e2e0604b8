"""Split CSV files of any size into numbered records and fields, supporting both LF and CRLF line endings.

Outside quotes, LF and CRLF terminate a record; inside quotes, they are data. A record spans multiple lines only if it
fully conforms to RFC 4180: each quote opens a field, is escaped by doubling, or closes a field right before a comma or
the end of the record. A line that opens a quote without a valid continuation becomes a single malformed record, and
parsing resumes at the next line. A stray quote or truncated record therefore affects only one line, regardless of where
the next quote is.

This rule means most lines can be ignored when finding record boundaries. A *marker* is a line that an open quote cannot
continue through. A multiline record runs from a marker that *opens* a quote to the next marker, which must *close* it.

A task that starts mid-file cannot know whether it is inside quotes, so the first pass summarizes each input split for
both cases. Chaining these summaries gives each split its initial quote state and first record number. The second pass
then parses all splits in parallel, and stays in the JVM if the records are simply consecutive lines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from itertools import groupby, pairwise
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    raise_error,
    regexp_extract_all,
    replace,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from quillcast.operators.arrow import chunks, create_local_dataframe
from quillcast.session import materialize

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_REST_OF_FIELD = r"(?:[^,\r\n]++|\r(?!\n))*+"
_ANY_FIELD = rf'(?:"{_QUOTED_CONTENT}")?+{_REST_OF_FIELD}'
_STRICT_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?:[^",\r\n]++|\r(?!\n))*+)'
_STRICT_RECORD = rf"(?:{_STRICT_FIELD},)*+{_STRICT_FIELD}"
_STRICT_UNCLOSED_RECORD = rf'(?:{_STRICT_FIELD},)*+"{_QUOTED_CONTENT}'
# In a single-line record, an unquoted field may contain quotes, e.g. 5" nails
_VALID_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"){_REST_OF_FIELD})'

_OPENS, _CLOSES, _BLANK = 1, 2, 4
_KIND_BITS = 3
_RECORDS_PER_BATCH = 10_000
_MAX_ATTEMPTS = 4
_SPLITS_CHANGED_MESSAGE = "the files were split differently in two passes; set spark.sql.files.minPartitionNum"
_SPLIT_COLUMNS = ("file", "split", "split_bytes", "task")
_SPLIT_STATE_SCHEMA = """
    file string, split long, split_bytes long, task int,
    first_serial long, inside boolean, runs_on boolean, records_before long, file_position long
"""


class MixedHeadersError(ValueError):
    """Raised when the files of a table do not have the same columns in the same order."""


def split_records(body: Column) -> Column:
    """Split a file's full text into records using the same rules as ``read_records``. Blank lines are skipped."""
    record_or_line = rf"({_STRICT_RECORD}|(?:[^\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(body, lit(record_or_line), 1), "")


def split_fields(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote_field(text: Column) -> Column:
        inner = substring(text, 2, length(text) - 2)
        return when(text.like('"%"'), replace(inner, lit('""'), lit('"'))).otherwise(
            text
        )

    fields = regexp_extract_all(concat(lit(","), record), lit(f",({_ANY_FIELD})"), 1)
    return when(record.contains('"'), transform(fields, unquote_field)).otherwise(
        F.split(record, ",")
    )


def detect_quoting_error(record: Column) -> Column:
    """Return a description of the record's quoting error, or null if there is none."""
    return (
        when(
            ~record.contains('"')
            | _matches(record, rf"(?:{_VALID_FIELD},)*+{_VALID_FIELD}"),
            None,
        )
        .when(
            _matches(record, rf'(?:{_VALID_FIELD},)*+"{_QUOTED_CONTENT}'),
            "unclosed quote",
        )
        .otherwise("text after a closing quote")
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


class CsvRecords(NamedTuple):
    """Parsed CSV input. ``rows`` holds each ``record`` with its ``file``, per-file ``record_no`` and ``position``.

    Both indexes are zero-based, and ``position`` is global across all files in path order.
    ``unlike_files`` holds the first file for each distinct header.
    """

    rows: DataFrame
    lines: DataFrame
    unlike_files: list[str]

    def header(self) -> list[str]:
        """Return the header fields shared by all files, or an empty list if all files are empty."""
        if len(self.unlike_files) > 1:
            raise MixedHeadersError(
                f"{' and '.join(self.unlike_files[:2])} have different headers"
            )
        non_blank_lines = self.lines.where(
            col("file").isin(self.unlike_files) & (col("text") != "")
        )
        first_row = non_blank_lines.select(split_fields(col("text"))).first()
        return first_row[0] if first_row else []


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read records from a file, or recursively from a directory. Blank lines outside quotes are skipped.

    Only a path and a few numbers per split are collected and broadcast, no more than Spark holds to plan the scan.
    """
    lines = _read_lines(spark, path)
    indexed_lines = lines.withColumns(
        {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
    )
    splits = sorted(
        _summarize_splits(indexed_lines).collect(),
        key=lambda split: (unquote(split.file), split.split),
    )
    states = _resolve_split_states(splits)
    joined = indexed_lines.join(
        broadcast(create_local_dataframe(spark, states, _SPLIT_STATE_SCHEMA)),
        list(_SPLIT_COLUMNS),
        "left",
    )
    joined = joined.withColumn(
        "records_before",
        coalesce("records_before", raise_error(_SPLITS_CHANGED_MESSAGE)),
    )

    if any(state["inside"] for state in states):
        records = _merge_partial_records(materialize(_assemble_records(joined)))
    elif any(
        split.has_gaps or split.if_outside.records < split.filled for split in splits
    ):
        records = _assemble_records(joined).drop("part_of")
    else:
        record_no = col("records_before") + col("serial") - col("first_serial")
        columns = {
            "record_no": record_no,
            "position": col("file_position") + record_no,
            "record": col("text"),
        }
        records = (
            joined.withColumns(columns).where("text != ''").select("file", *columns)
        )

    header_hashes = {
        split.file: split.first_line_hash for split in reversed(splits) if split.filled
    }
    return CsvRecords(
        records,
        lines,
        sorted({digest: file for file, digest in header_hashes.items()}.values()),
    )


def retried_if_splits_change(
    read: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Add retries to a function that calls ``read_records`` and materializes its rows.

    Spark splits small inputs based on the number of cores. If an executor is added or removed between the two passes,
    the second pass fails instead of returning incorrect records, and both passes are retried.
    """

    @wraps(read)
    def wrapper(*args, **kwargs) -> DataFrame:
        for _ in range(_MAX_ATTEMPTS - 1):
            try:
                return read(*args, **kwargs)
            except PySparkException as error:
                if _SPLITS_CHANGED_MESSAGE not in str(error):
                    raise
        return read(*args, **kwargs)

    return wrapper


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each raw ``line``, its ``text`` without a trailing CR, and its ``kind`` if it is a marker or blank."""
    line, text = col("value"), col("text")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("_metadata.file_block_length").alias("split_bytes"),
        line.alias("line"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("text"),
    )
    is_marker = text.contains('"') & ~_matches(
        text, rf'{_QUOTED_CONTENT}(?:",{_STRICT_UNCLOSED_RECORD})?'
    )
    opens = _matches(text, _STRICT_UNCLOSED_RECORD)
    closes = _matches(text, rf'{_QUOTED_CONTENT}"(?:,{_STRICT_RECORD})?')
    marker_flags = _OPENS * opens.cast("int") + _CLOSES * closes.cast("int")
    return lines.withColumn(
        "kind", when(text == "", _BLANK).when(is_marker, marker_flags)
    )


def _summarize_splits(lines: DataFrame) -> DataFrame:
    """Return one row per split, with a summary for each initial quote state: ``if_outside`` and ``if_inside``.

    Each summary counts the ``records`` that start in the split. If the split ends with an open quote, the last
    ``n_trailing`` of them count as records only if that quote turns out to be malformed.
    """

    def build_summary_expr(open_at: str) -> str:
        serial = f"shiftright(line, {_KIND_BITS})"
        # Advance the open quote's position for each blank line, so that distances count only non-blank lines.
        return f"""aggregate(notable, struct(CAST({open_at} AS long) AS open_at, filled AS records),
            (state, line) -> CASE
                WHEN line & {_BLANK} > 0 THEN struct(state.open_at + 1 AS open_at, state.records AS records)
                WHEN line & {_CLOSES} > 0 AND state.open_at IS NOT NULL THEN struct(
                    CAST(NULL AS long) AS open_at, state.records - {serial} + state.open_at AS records)
                ELSE struct(if(line & {_OPENS} > 0, {serial}, NULL) AS open_at, state.records AS records)
            END,
            state -> struct(state.records AS records, last_serial - state.open_at AS n_trailing))"""

    non_blank_serial = when(col("text") != "", col("serial"))
    splits = lines.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("serial").alias("first_serial"),
        F.max("serial").alias("last_serial"),
        count(non_blank_serial).alias("filled"),
        F.max(non_blank_serial).alias("last_filled"),
        min_by("text", non_blank_serial).alias("first_line"),
        sort_array(collect_list(shiftleft("serial", _KIND_BITS) + col("kind"))).alias(
            "notable"
        ),
    )
    return splits.withColumn(
        "first_line_hash", xxhash64(split_fields(col("first_line")))
    ).selectExpr(
        *_SPLIT_COLUMNS,
        "first_serial",
        "filled",
        "first_line_hash",
        "last_filled - first_serial >= filled AS has_gaps",
        f"get(filter(notable, line -> line & {_BLANK} = 0), 0) & {_CLOSES} > 0 AS first_mark_closes",
        f"{build_summary_expr('NULL')} AS if_outside",
        f"{build_summary_expr('first_serial - 1')} AS if_inside",
    )


def _resolve_split_states(splits: Sequence[Row]) -> list[dict]:
    """Compute each split's record offsets and whether it starts (``inside``) or ends (``runs_on``) mid-record."""
    states, file_position = [], 0
    for _, file_splits in groupby(splits, key=attrgetter("file")):
        file_splits = list(file_splits)
        next_marker_closes = False
        closed_later = []
        for split in reversed(file_splits):
            closed_later.append(next_marker_closes)
            next_marker_closes = (
                next_marker_closes
                if split.first_mark_closes is None
                else split.first_mark_closes
            )
        in_quotes, records_before = False, 0
        for split, next_marker_closes in zip(file_splits, reversed(closed_later)):
            n_records, n_trailing = split.if_inside if in_quotes else split.if_outside
            continues = next_marker_closes and n_trailing is not None
            state = {
                "inside": in_quotes,
                "runs_on": continues,
                "records_before": records_before,
            }
            states.append(split.asDict() | state | {"file_position": file_position})
            in_quotes = continues
            records_before = (
                records_before + n_records - (n_trailing if continues else 0)
            )
        file_position += records_before
    return states


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble lines into records. Records spanning splits are emitted in parts, with ``part_of`` set to the split."""
    projected = lines.select(
        "file",
        "split",
        "inside",
        "runs_on",
        "records_before",
        "file_position",
        "line",
        "kind",
    )
    return projected.mapInArrow(
        _assemble_batches,
        "file string, record_no long, position long, record string, part_of long",
    )


def _assemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def slice_by_split() -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            run_ends = [
                pc.run_end_encode(batch[name]).run_ends.to_numpy()
                for name in ("file", "split")
            ]
            yield from (
                batch[start:end]
                for start, end in pairwise([0, *np.union1d(*run_ends).tolist()])
            )

    for state, split_batches in groupby(
        slice_by_split(),
        key=lambda batch: batch[:1].drop_columns(["line", "kind"]).to_pylist()[0],
    ):
        next_record_no = state["records_before"] - state["inside"]
        for lines, is_continuation in _resolve_record_boundaries(
            split_batches, state["inside"], state["runs_on"]
        ):
            for records in chunks(
                [_join_lines(lines, is_continuation)], _RECORDS_PER_BATCH
            ):
                record_numbers = np.arange(
                    next_record_no, next_record_no := next_record_no + len(records)
                )
                yield pa.record_batch(
                    {
                        "file": pa.repeat(state["file"], len(records)),
                        "record_no": record_numbers,
                        "position": state["file_position"] + record_numbers,
                        "record": records["record"],
                        "part_of": pc.if_else(records["partial"], state["split"], None),
                    }
                )


def _resolve_record_boundaries(
    batches: Iterable[pa.RecordBatch], in_quotes: bool, ends_in_quotes: bool
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of a split's lines, with a mask of whether each line, plus the next one, continues a record.

    Lines after an open quote are buffered until the next marker resolves them, so at most one split is buffered.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch.select(["line", "kind"]))
        if len(buffer) == 1 or pc.any(pc.less(batch["kind"], _BLANK)).as_py():
            lines = pa.concat_batches(buffer)
            is_continuation, open_index = _match_quotes(
                lines["kind"].fill_null(_BLANK).to_numpy(), in_quotes
            )
            if open_index:
                yield lines[:open_index], is_continuation[: open_index + 1]
            buffer = [lines[open_index:]] if open_index < len(lines) else []
            in_quotes = in_quotes and not open_index
    if buffer:
        lines = pa.concat_batches(buffer)
        yield lines, np.append(in_quotes, np.full(len(lines), ends_in_quotes))


def _match_quotes(kinds: np.ndarray, in_quotes: bool) -> tuple[np.ndarray, int]:
    """Return the continuation mask for completed records and the unclosed quote's index (``len(kinds)`` if none)."""
    positions = np.append(-1, np.flatnonzero(kinds < _BLANK))
    markers = np.append(_OPENS * in_quotes, kinds[positions[1:]])
    can_pair = (markers[:-1] & _OPENS > 0) & (markers[1:] & _CLOSES > 0)
    # A marker that could open or close a quote does only one, so take every other pair in a run of candidate pairs.
    indices = np.arange(len(can_pair))
    is_paired = can_pair & (
        (indices - np.maximum.accumulate(np.where(can_pair, -1, indices))) % 2 == 1
    )
    deltas = np.zeros(len(kinds) + 1, np.int8)
    deltas[positions[:-1][is_paired] + 1], deltas[positions[1:][is_paired] + 1] = 1, -1
    has_unclosed_quote = markers[-1] & _OPENS and not is_paired[-1:].any()
    return deltas.cumsum() > 0, (
        max(0, int(positions[-1])) if has_unclosed_quote else len(kinds)
    )


def _join_lines(lines: pa.RecordBatch, is_continuation: np.ndarray) -> pa.RecordBatch:
    """Concatenate the lines of each ``record``, flagging it as ``partial`` if it starts or ends outside this batch."""
    is_start = ~is_continuation[:-1] & (lines["kind"].fill_null(0).to_numpy() != _BLANK)
    in_record = is_start | is_continuation[:-1]
    offsets = np.union1d(
        np.flatnonzero(is_start[in_record]), [0, in_record.sum()]
    ).astype(np.int32)
    line_bytes = lines["line"].cast(pa.binary())
    ends_in_crlf = pc.and_(
        pc.ends_with(line_bytes, "\r"), pa.array(~is_continuation[1:])
    )
    line_bytes = pc.if_else(
        ends_in_crlf, pc.binary_slice(line_bytes, 0, -1), line_bytes
    ).filter(in_record)
    records = pc.binary_join(pa.ListArray.from_arrays(offsets, line_bytes), b"\n").view(
        pa.string()
    )
    indices = np.arange(len(records))
    is_partial = (indices == 0) & is_continuation[0] | (
        indices == len(records) - 1
    ) & is_continuation[-1]
    return pa.record_batch({"record": records, "partial": is_partial})


def _merge_partial_records(records: DataFrame) -> DataFrame:
    text = array_join(
        sort_array(collect_list(struct("part_of", "record")))["record"], "\n"
    )
    merged = (
        records.where("part_of IS NOT NULL")
        .groupBy("file", "record_no", "position")
        .agg(text.alias("record"))
    )
    return records.where("part_of IS NULL").drop("part_of").unionByName(merged)
