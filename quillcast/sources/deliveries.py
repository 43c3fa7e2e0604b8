"""Ingest CSV files delivered in a directory or as table rows with one whole file per ``body``.

File bodies are split into records and fields with possessive regular expressions, which run in the JVM in linear time.
``from_csv`` is unsuitable: it parses only one record, and accepts missing fields and loosely formatted numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quillcast import schemas
from quillcast.functions.numeric import parse_decimal, parse_integer
from quillcast.operators.joins import lookup_join
from quillcast.session import cached, run_in_parallel, materialize
from quillcast.sources.csv_files import INPUT_ORDER
from quillcast.sources.csv_records import (
    detect_quoting_error,
    read_records,
    retried_if_splits_change,
    split_fields,
    split_records,
)
from quillcast.sources.tables import ensure_parallelism, write_table


@dataclass(frozen=True)
class FileKind:
    """Schema and validation rules for one kind of file. String and integer fields are required unless ``optional``."""

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()
    rules: Mapping[str, Callable[[Column], Column]] = field(default_factory=dict)


QUESTION_FILES = FileKind(
    "questions",
    schemas.QUESTIONS,
    optional=("question_text",),
    rules={"target": lambda text: text.isin("0", "1")},
)
FEATURE_FILES = FileKind(
    "features", schemas.WEEKLY_FEATURES, optional=("week_start_date",)
)
LABEL_FILES = FileKind(
    "labels",
    schemas.WEEKLY_LABELS,
    rules={"total_cases": lambda text: text.try_cast("int") >= 0},
)
FILE_KINDS = (QUESTION_FILES, FEATURE_FILES, LABEL_FILES)

_AUDIT_COLUMNS = ("file", "record_no", "fields", "problem", "status")


def parse_deliveries(files: DataFrame, kind: FileKind) -> DataFrame:
    """Parse files of one kind into a row per record after the header, with ``file_id``, ``sent_at`` and typed fields.

    ``problem`` is null for valid records. Invalid records retain the raw ``record``, located by ``record_no``.
    """
    source_columns = ["file_id", "sent_at"]
    data_records = F.filter(split_records(col("body")), lambda _, index: index > 0)
    records = (
        ensure_parallelism(files.where(col("kind") == kind.name), "file_id")
        .select(*source_columns, posexplode(data_records).alias("record_no", "record"))
        .transform(_with_fields)
    )
    raw_record = when(isnotnull("problem"), col("record")).alias("record")
    return _validate_records(records, kind).select(
        *source_columns, *kind.schema.names, "problem", "record_no", raw_record
    )


def _with_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            "fields": split_fields(col("record")),
            "problem": detect_quoting_error(col("record")),
        }
    )


def _validate_records(records: DataFrame, kind: FileKind) -> DataFrame:
    """Parse ``fields`` into typed columns and set ``problem`` for records that fail validation."""
    raw_fields = {
        name: get("fields", index) for index, name in enumerate(kind.schema.names)
    }
    parsed = records.withColumns(
        {column.name: _parse(raw_fields[column.name], column) for column in kind.schema}
    )
    error = when(size("fields") != len(raw_fields), f"not {len(raw_fields)} fields")
    for column in kind.schema:
        if column.name not in kind.optional:
            error = error.when(
                _is_invalid(raw_fields[column.name], column, kind),
                f"invalid {column.name}",
            )
    return parsed.withColumn("problem", coalesce("problem", error))


def _parse(text: Column, column: StructField) -> Column:
    if column.dataType == StringType():
        return nullif(text, lit(""))
    return (
        parse_decimal(text)
        if column.dataType == DoubleType()
        else parse_integer(text, column.dataType)
    )


def _is_invalid(text: Column, column: StructField, kind: FileKind) -> Column:
    invalid = isnull(column.name)
    if column.dataType == DoubleType():
        invalid &= ~text.isin("", "NaN")
    if column.name in kind.rules:
        invalid |= ~kind.rules[column.name](text)
    return invalid


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the typed fields of the records that passed validation."""
    return parsed.where(isnull("problem")).drop("problem", "record_no", "record")


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the source location, validation error and raw text of each rejected record."""
    return parsed.where(isnotnull("problem")).select(
        "file_id", "record_no", "problem", "record"
    )


def ingest_deliveries(files: DataFrame, kind: FileKind, output_dir: str) -> DataFrame:
    """Write valid records to ``<output_dir>/rows`` and return them. Invalid records go to ``<output_dir>/rejected``."""
    with cached(parse_deliveries(files, kind).drop("sent_at")) as parsed:
        write_table(get_rejected_records(parsed), f"{output_dir}/rejected")
        return write_table(get_valid_records(parsed), f"{output_dir}/rows")


def load_csv_folder(spark: SparkSession, folder: str, output_dir: str) -> DataFrame:
    """Load the files under ``folder`` into one table per kind in ``output_dir``, overwriting any previous load.

    A file's kind is the last occurrence of 'questions', 'features' or 'labels' in its path. Invalid records go to
    ``<output_dir>/rejected``. Returns every record with its ``kind``, ``file``, ``record_no``, ``fields``, ``problem``
    and ``status``: 'header', 'too_few', 'too_many', 'good', 'bad_value' or 'unknown_kind'.
    """
    file_kind = regexp_extract(
        "file", f".*({'|'.join(kind.name for kind in FILE_KINDS)})", 1
    )
    records = _read_with_headers(spark, folder).withColumn("kind", file_kind)

    def load_kind(kind: FileKind) -> DataFrame:
        validated = _with_status(records.where(col("kind") == kind.name), kind)
        write_table(
            validated.where("status = 'good'").select(kind.schema.names),
            f"{output_dir}/{kind.name}",
        )
        return validated.select("kind", *_AUDIT_COLUMNS)

    rejection_columns = {
        "problem": lit("the path names no kind of file"),
        "status": lit("unknown_kind"),
    }
    unmatched_records = (
        records.where("kind = ''")
        .withColumns(rejection_columns)
        .select("kind", *_AUDIT_COLUMNS)
    )
    audit_records = reduce(
        DataFrame.union,
        run_in_parallel(spark, load_kind, FILE_KINDS),
        unmatched_records,
    )
    write_table(audit_records.where(isnotnull("problem")), f"{output_dir}/rejected")
    return audit_records


def read_valid_records(
    spark: SparkSession, folder: str, kind: FileKind, rejected_path: str
) -> DataFrame:
    """Read valid, typed records with their ``INPUT_ORDER`` from files of one ``kind``, without deduplicating.

    Records are validated as in ``load_csv_folder``, and invalid ones overwrite the table at ``rejected_path``.
    """
    validated = _with_status(_read_with_headers(spark, folder), kind)
    write_table(
        validated.where(isnotnull("problem")).select(*_AUDIT_COLUMNS), rejected_path
    )
    return validated.where("status = 'good'").select(
        *kind.schema.names, col("position").alias(INPUT_ORDER)
    )


@retried_if_splits_change
def _read_with_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``fields`` of every record, joined with its file's ``header``."""
    records = materialize(_with_fields(read_records(spark, folder).rows).drop("record"))
    return lookup_join(
        records,
        records.where("record_no = 0").selectExpr("file", "fields AS header"),
        ["file"],
    )


def _with_status(records: DataFrame, kind: FileKind) -> DataFrame:
    is_header = col("fields") == col("header")
    status = (
        when(is_header, "header")
        .when(size("fields") < len(kind.schema), "too_few")
        .when(size("fields") > len(kind.schema), "too_many")
        .when(isnull("problem"), "good")
        .otherwise("bad_value")
    )
    validated = _validate_records(records, kind).withColumns(
        {"status": status, "problem": when(~is_header, col("problem"))}
    )
    return materialize(validated.drop("header"))
