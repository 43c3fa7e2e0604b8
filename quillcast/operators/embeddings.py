"""Distributed word embedding lookup for questions.

Joining a 1.2 kB vector to every token would shuffle about 200 times the size of the text, heavily skewed towards a few
hot keys. Vectors are therefore broadcast, up to a size threshold. A larger vocabulary is written once to a directory
mounted on the executors, and tasks read the vectors they need. Without such a directory, the first entries are
broadcast, since word-vector files list frequent words first, and each remaining word is sent once to every partition
that uses it. All strategies return each word's exact vector, except that values are clipped to the float32 range.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    isnotnull,
    octet_length,
    posexplode,
    size,
    transform,
    when,
)

from quillcast.functions.text import DEFAULT_LIMITS, TextLimits, tokenize
from quillcast.network.layers import SequenceLayout
from quillcast.network.model import TextBatch
from quillcast.operators.arrow import (
    CHUNK_ROWS,
    map_chunks,
    to_float32,
    to_lists,
    to_matrix,
    to_packed,
)
from quillcast.operators.ordering import running_totals
from quillcast.operators.rare_words import with_rare_words
from quillcast.operators.vector_files import VectorFiles
from quillcast.schemas import VECTOR_WIDTH
from quillcast.session import materialize, make_scratch_path
from quillcast.sources import storage

VECTOR_BROADCAST_BYTES = 128 * 1024 * 1024
TEXT_COLUMNS = ("_tokens", "_rare_words")


@dataclass(frozen=True)
class TextReader:
    """Converts an Arrow chunk of embedded questions to a ``TextBatch`` on an executor."""

    common_words: Broadcast
    limits: TextLimits
    files: VectorFiles | None = None

    def __call__(
        self, chunk: pa.RecordBatch, dtype: np.dtype = np.float64
    ) -> TextBatch:
        sentences = chunk["_tokens"].flatten()
        tokens = sentences.flatten().dictionary_encode()
        distinct_tokens = tokens.dictionary.to_pylist()
        token_to_index, vectors = self.common_words.value
        embeddings = vectors[
            [0, *(token_to_index.get(token, 0) for token in distinct_tokens)]
        ].astype(dtype)
        if self.files:
            embeddings[1:] = self.files.vectors_of(distinct_tokens)
        elif "_rare_words" in chunk.column_names and len(
            rare_words := chunk["_rare_words"].flatten()
        ):
            token_to_local_index = {
                token: index for index, token in enumerate(distinct_tokens, 1)
            }
            indices = np.array(
                [
                    token_to_local_index.get(token, 0)
                    for token in rare_words.field("token").to_pylist()
                ]
            )
            embeddings[indices[indices > 0]] = to_float32(
                to_matrix(rare_words.field("vector"))[indices > 0]
            )
        return TextBatch(
            embeddings,
            tokens.indices.to_numpy().astype(np.intp) + 1,
            SequenceLayout(sentences.value_lengths().to_numpy(), self.limits.tokens),
            SequenceLayout(
                chunk["_tokens"].value_lengths().to_numpy(), self.limits.sentences
            ),
        )


@dataclass(frozen=True)
class EmbeddedText:
    """Tokenised questions and the reader that tasks use to look up their word vectors."""

    rows: DataFrame
    read: TextReader

    def map(
        self,
        func: Callable[[TextBatch], Sequence[pa.Array]],
        output_schema: str,
        chunk_rows: int = CHUNK_ROWS,
    ) -> DataFrame:
        """Apply ``func`` to each batch, replacing the text columns with the columns in ``output_schema``.

        Returns one row per question, with null outputs for questions that have no sentences.
        """
        reader = self.read
        return map_chunks(
            self.rows,
            TEXT_COLUMNS,
            lambda chunk: func(reader(chunk)),
            output_schema,
            chunk_rows,
        )

    def where(self, condition: Column | str) -> EmbeddedText:
        return replace(self, rows=self.rows.where(condition))

    def with_sentences(self) -> EmbeddedText:
        """Filter to questions with at least one sentence, as the network requires."""
        return self.where(isnotnull("_tokens"))

    def materialized(self) -> EmbeddedText:
        return replace(self, rows=materialize(self.rows))

    def carrying(self, name: str, func: Callable[[Column], Column]) -> EmbeddedText:
        """Add a passthrough column derived from the token arrays, which are null for questions with no sentences."""
        return replace(self, rows=self.rows.withColumn(name, func(col("_tokens"))))

    def cut_to(self, limits: TextLimits) -> EmbeddedText:
        """Truncate the questions to lower sentence and token limits."""
        tokens = transform(
            F.slice("_tokens", 1, limits.sentences),
            lambda words: F.slice(words, 1, limits.tokens),
        )
        return EmbeddedText(
            self.rows.withColumn("_tokens", tokens), replace(self.read, limits=limits)
        )


class WordVectors:
    """A vocabulary of unique ``token``, ``token_id`` and ``vector`` rows, prepared once and reused across DataFrames.

    Each token must appear only once. A vocabulary too large to broadcast is written to ``folder``, a new path on a
    file system mounted on all executors. Without ``folder``, most vectors are attached to the questions that use them,
    which takes far more disk and memory.
    """

    def __init__(
        self,
        vocabulary: DataFrame,
        width: int = VECTOR_WIDTH,
        folder: str | None = None,
    ):
        self.width = width
        vocab_df = materialize(
            vocabulary.select(
                "token", "token_id", "vector", self._word_bytes().alias("bytes")
            )
        )
        common_df = vocab_df
        self._rare = None
        self._files = None
        exceeds_broadcast_limit = (
            vocab_df.agg(F.sum("bytes")).first()[0] or 0
        ) > VECTOR_BROADCAST_BYTES
        if exceeds_broadcast_limit and folder:
            common_df = vocab_df.limit(0)
            self._files = VectorFiles.write(vocab_df, width, folder)
        elif exceeds_broadcast_limit:
            sizes_df = running_totals(
                vocab_df.select("token_id", "bytes"), ["bytes"], ["token_id"]
            )
            (cutoff_id,) = (
                sizes_df.where(col("bytes_running") > VECTOR_BROADCAST_BYTES)
                .agg(F.min("token_id"))
                .first()
            )
            common_df = vocab_df.where(col("token_id") < cutoff_id)
            rare_df = vocab_df.where(col("token_id") >= cutoff_id)
            self._rare = rare_df.select("token", "vector")
        self._common = self._broadcast(common_df.select("token", "vector"))

    @classmethod
    def in_shared_folder(
        cls, vocabulary: DataFrame, width: int = VECTOR_WIDTH
    ) -> WordVectors:
        """Create an instance with ``folder`` in the shared scratch directory, if that is on a mounted file system."""
        spark = vocabulary.sparkSession
        return cls(
            vocabulary,
            width,
            storage.mounted_path(spark, make_scratch_path(spark, "word-vectors")),
        )

    def embed(
        self, questions: DataFrame, limits: TextLimits = DEFAULT_LIMITS
    ) -> EmbeddedText:
        """Tokenise ``question_text``, preserving the other columns and the partitioning."""
        tokenized_df = questions.withColumn(
            "_tokens", tokenize(col("question_text"), limits)
        ).drop("question_text")
        tokenized_df = tokenized_df.withColumn(
            "_tokens", when(size("_tokens") > 0, col("_tokens"))
        )
        if self._rare is not None:
            tokenized_df = with_rare_words(
                tokenized_df, self._rare, limits.sentences * limits.tokens
            )
        return EmbeddedText(tokenized_df, TextReader(self._common, limits, self._files))

    def _word_bytes(self) -> Column:
        return octet_length("token") + 4 * self.width

    def _broadcast(self, words: DataFrame) -> Broadcast:
        """Broadcast a token-to-index map and its embedding matrix. Row 0 is all zeros, for unknown words and padding."""
        vocab_table = words.toArrow()
        vectors = np.zeros((len(vocab_table) + 1, self.width), np.float32)
        if len(vocab_table):
            vectors[1:] = to_float32(to_matrix(vocab_table["vector"]))
        token_to_index = {
            token: index
            for index, token in enumerate(vocab_table["token"].to_pylist(), 1)
        }
        return words.sparkSession.sparkContext.broadcast((token_to_index, vectors))


def per_sentence(questions: DataFrame, *columns: str) -> DataFrame:
    """Explode per-sentence array columns into one row per sentence, indexed by ``sent_pos``."""
    return posexplode_arrays(questions, "sent_pos", columns)


def posexplode_arrays(
    rows: DataFrame, position: str, columns: Sequence[str]
) -> DataFrame:
    """Explode the first array in ``columns`` with a 0-based ``position``, taking matching elements from the rest."""
    passthrough_columns = [name for name in rows.columns if name not in columns]
    first, *rest = columns
    exploded_df = rows.select(
        *passthrough_columns, *rest, posexplode(first).alias(position, first)
    )
    return exploded_df.select(
        *passthrough_columns,
        position,
        first,
        *[get(name, position).alias(name) for name in rest],
    )


def sentence_matrices(text: EmbeddedText) -> DataFrame:
    """Return one row per sentence: its padded ``matrix``, ``n_tokens``, and each vector's L2 norm and first element."""

    def build_matrices(batch: TextBatch) -> list[pa.Array]:
        padded_ids = batch.words.padded(batch.ids, 0)
        vectors = batch.table.astype(np.float32)
        columns = (
            vectors[padded_ids],
            batch.words.lengths,
            np.linalg.norm(batch.table, axis=1)[padded_ids],
            vectors[padded_ids, 0],
        )
        return [to_lists(column, batch.sentences.lengths) for column in columns]

    output_types = {
        "matrix": "array<array<float>>",
        "n_tokens": "int",
        "slot_norms": "array<double>",
        "slot_firsts": "array<float>",
    }
    nested_schema = ", ".join(
        f"{name} array<{data_type}>" for name, data_type in output_types.items()
    )
    return per_sentence(
        text.map(build_matrices, nested_schema, chunk_rows=64), *output_types
    )


def max_pooled_vectors(text: EmbeddedText, packed: bool = False) -> DataFrame:
    """Max-pool each question's word vectors into ``features``, treating unknown words as zero vectors.

    The output is an array column, or binary if ``packed`` is set, for data that only the dense layers will read.
    """
    to_column, data_type = (
        (to_packed, "binary") if packed else (to_lists, "array<float>")
    )

    def max_pool(batch: TextBatch) -> list[pa.Array]:
        sentence_vectors = batch.words.pool(
            np.maximum, batch.table.astype(np.float32)[batch.ids]
        )
        return [to_column(batch.sentences.pool(np.maximum, sentence_vectors))]

    return text.map(max_pool, f"features {data_type}")
