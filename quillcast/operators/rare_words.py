"""Per-partition lookup of word vectors when the vocabulary is too large to broadcast.

The vectors for each partition's distinct words are shuffled to that partition and sorted ahead of its questions, and
the task attaches them to the rows. Shuffle volume therefore scales with distinct words per partition rather than with
occurrences: even a word used in a third of all questions is sent only once per partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    flatten,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from quillcast.operators.arrow import chunks
from quillcast.operators.joins import lookup_join
from quillcast.session import materialize

# Maximum number of vectors a task holds in memory: 150 MB at 300 dimensions.
WORDS_AT_ONCE = 125_000

_WORD_VECTOR_TYPE = pa.struct({"token": pa.string(), "vector": pa.list_(pa.float32())})
_ROWS_PER_BATCH = 256


def with_rare_words(
    questions: DataFrame, vectors: DataFrame, tokens_per_question: int
) -> DataFrame:
    """Add ``_rare_words``: the ``token`` and ``vector`` of each distinct word of ``_tokens`` found in ``vectors``.

    Rows keep their partitions and need no key. A partition with more than ``WORDS_AT_ONCE`` such words is split into
    buckets that its task processes sequentially, each with its own vectors.
    """
    id_cols = {"_task": spark_partition_id(), "_row": monotonically_increasing_id()}
    df = materialize(questions.withColumns(id_cols))
    num_buckets = 1
    limit = max(WORDS_AT_ONCE, tokens_per_question)
    while True:
        tokens = df.select(
            "_task", _piece(num_buckets), explode(flatten("_tokens")).alias("token")
        ).distinct()
        required_tokens = materialize(
            tokens.join(vectors.select("token"), "token", "semi")
        )
        (max_count,) = (
            required_tokens.groupBy("_task", "_piece")
            .count()
            .agg(zeroifnull(F.max("count")))
            .first()
        )
        if max_count <= limit:
            break
        num_buckets *= math.ceil(max_count / limit)

    word = struct("token", "vector").alias("_word")
    bucket_vectors = lookup_join(vectors, required_tokens, ["token"], "inner").select(
        "_task", "_piece", word
    )
    combined = df.select("*", _piece(num_buckets)).unionByName(
        bucket_vectors, allowMissingColumns=True
    )
    repartitioned = combined.repartitionById(max(1, df.rdd.getNumPartitions()), "_task")
    sorted_df = repartitioned.sortWithinPartitions(
        "_piece", asc_nulls_first("_row")
    ).drop(*id_cols)
    schema = StructType(
        [
            *questions.schema,
            StructField("_rare_words", from_arrow_type(pa.list_(_WORD_VECTOR_TYPE))),
        ]
    )
    return sorted_df.mapInArrow(_attach_word_vectors, schema)


def _piece(num_buckets: int) -> Column:
    return (col("_row") % num_buckets).alias("_piece")


def _attach_word_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[pa.RecordBatch]:
        """Yield contiguous slices that contain only the words or only the questions of one bucket."""
        for batch in filter(len, batches):
            run_keys = 2 * batch["_piece"].to_numpy() + batch[
                "_word"
            ].is_null().to_numpy(zero_copy_only=False)
            starts = np.flatnonzero(np.diff(run_keys, prepend=-1)).tolist()
            yield from (
                batch[start:end] for start, end in pairwise([*starts, len(batch)])
            )

    for _, bucket_runs in groupby(
        iter_runs(), key=lambda run: run["_piece"][0].as_py()
    ):
        words, token_to_index = pa.array([], _WORD_VECTOR_TYPE), {}
        for is_word_run, runs in groupby(
            bucket_runs, key=lambda run: run["_word"][0].is_valid
        ):
            if is_word_run:
                words = pa.concat_arrays([run["_word"] for run in runs]).cast(
                    _WORD_VECTOR_TYPE
                )
                token_to_index = {
                    token: index
                    for index, token in enumerate(words.field("token").to_pylist())
                }
            else:
                for chunk in chunks(runs, _ROWS_PER_BATCH):
                    rare_words = _gather_question_words(
                        chunk["_tokens"], words, token_to_index
                    )
                    yield chunk.drop_columns(["_piece", "_word"]).append_column(
                        "_rare_words", rare_words
                    )


def _gather_question_words(
    questions: pa.ListArray, words: pa.StructArray, token_to_index: dict[str, int]
) -> pa.ListArray:
    sentences = questions.flatten()
    tokens = sentences.flatten().dictionary_encode()
    word_idx = np.array(
        [token_to_index.get(token, -1) for token in tokens.dictionary.to_pylist()],
        np.int64,
    )
    word_idx = word_idx[tokens.indices.to_numpy()]
    question_idx = np.repeat(
        np.arange(len(questions)), questions.value_lengths().fill_null(0).to_numpy()
    )
    question_idx = np.repeat(question_idx, sentences.value_lengths().to_numpy())
    stride = max(1, len(words))
    question_idx, word_idx = np.divmod(
        np.unique((question_idx * stride + word_idx)[word_idx >= 0]), stride
    )
    offsets = np.searchsorted(question_idx, np.arange(len(questions) + 1)).astype(
        np.int32
    )
    return pa.ListArray.from_arrays(offsets, words.take(word_idx))
