"""Read word-vector text files: each line holds a token and its vector components, separated by single spaces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    count,
    explode,
    forall,
    isnotnull,
    lit,
    max_by,
    monotonically_increasing_id,
    split,
    substring_index,
    when,
)

from quillcast.functions.numeric import DECIMAL_PATTERN, is_finite
from quillcast.operators.joins import lookup_join
from quillcast.operators.ordering import running_totals
from quillcast.schemas import VECTOR_WIDTH
from quillcast.session import materialize
from quillcast.sources.tables import write_table

# Matches numbers that are guaranteed finite: a bounded number of integer digits and no positive exponent.
_BOUNDED_DECIMAL = r"-?+[0-9]{1,30}+(?:\.[0-9]*+)?+(?:[eE]-[0-9]++)?+"


def read_vector_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory's files in name order, as ``line_text`` with a zero-based ``line_no``.

    There is no header and no quoting, since a quote character can be a token. Line numbers are derived from the line
    counts of preceding splits, so the text itself is never shuffled.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        spark.read.text(path).select(
            *[f"_metadata.{name}" for name in split_keys],
            monotonically_increasing_id().alias("serial"),
            "value",
        )
    )
    split_stats = lines.groupBy(split_keys).agg(
        count("*").alias("lines"), F.min("serial").alias("first_serial")
    )
    offset = col("lines_running") - col("lines") - col("first_serial")
    split_offsets = running_totals(split_stats, ["lines"], split_keys).select(
        *split_keys, offset.alias("shift")
    )
    return lookup_join(lines, split_offsets, split_keys).select(
        (col("serial") + col("shift")).alias("line_no"), col("value").alias("line_text")
    )


def _numbers(line: Column, width: int, element_type: str = "float") -> Column:
    return F.slice(split(line, " "), 2, width).try_cast(f"array<{element_type}>")


def _is_valid(line: Column, width: int) -> Column:
    """Check for a token and exactly ``width`` finite numbers. Only lines that miss the regex fast path are cast."""

    def matches_format(number_pattern: str) -> Column:
        return line.rlike(rf"\A[^ ]*+(?: {number_pattern}){{{width}}}+\z")

    all_finite = forall(_numbers(line, width, "double"), is_finite)
    return matches_format(_BOUNDED_DECIMAL) | (
        matches_format(DECIMAL_PATTERN) & all_finite
    )


def parse_vectors(lines: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Parse each valid line into ``token_id`` (the line number), ``token`` and ``vector``.

    Vectors hold 32-bit floats, so a finite value outside that range, such as 1e39, overflows to infinity.
    """
    line = col("line_text")
    # Spark would push a plain filter down below the repartition, so validation would run in a single task.
    valid_lines = lines.select(
        "line_no", explode(when(_is_valid(line, width), array(line))).alias("line_text")
    )
    return valid_lines.select(
        col("line_no").alias("token_id"),
        substring_index(line, " ", 1).alias("token"),
        _numbers(line, width).alias("vector"),
    )


def get_invalid_lines(lines: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Return the lines that ``parse_vectors`` skips."""
    return lines.where(~_is_valid(col("line_text"), width))


def vocabulary(lines: DataFrame, width: int = VECTOR_WIDTH) -> DataFrame:
    """Parse the valid lines and return one row per token, as in ``deduplicate_vectors``."""
    return deduplicate_vectors(parse_vectors(lines, width))


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the ``token_id`` and ``vector`` of the last line per ``token``, with its occurrence count in ``n_lines``."""
    return (
        vectors.where(isnotnull("token"))
        .groupBy("token")
        .agg(
            F.max("token_id").alias("token_id"),
            count("*").alias("n_lines"),
            max_by("vector", "token_id").alias("vector"),
        )
    )


def unknown_token_id(lines: DataFrame) -> int:
    """Return the out-of-vocabulary token ID: one past the last line number, valid or not. Padding uses the next ID."""
    return lines.agg(coalesce(F.max("line_no") + 1, lit(0))).first()[0]


def write_embedding_table(
    lines: DataFrame, output_dir: str, width: int = VECTOR_WIDTH
) -> DataFrame:
    """Write the parsed vectors, plus zero vectors for 'unk' and 'pad', to ``<output_dir>/rows`` and return them.

    Invalid lines go to ``<output_dir>/rejected`` and do not shift token IDs.
    """
    unknown_id = unknown_token_id(lines)
    special_tokens = lines.sparkSession.range(
        unknown_id, unknown_id + 2, numPartitions=1
    ).select(
        col("id").alias("token_id"),
        when(col("id") == unknown_id, "unk").otherwise("pad").alias("kind"),
        array_repeat(lit(0).cast("float"), width).alias("vector"),
    )
    words = parse_vectors(lines, width).select(
        "token_id", lit("word").alias("kind"), "token", "vector"
    )
    write_table(get_invalid_lines(lines, width), f"{output_dir}/rejected")
    return write_table(
        words.unionByName(special_tokens, allowMissingColumns=True),
        f"{output_dir}/rows",
    )


def read_embedding_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the vocabulary from a table written by ``write_embedding_table``."""
    return deduplicate_vectors(spark.read.parquet(f"{path}/rows"))
