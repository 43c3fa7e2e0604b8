"""Token ids as raw binary shards, with a minimal perfect hash index for lookup by document key.

A store is a directory of little-endian files:

- ``shard-N.ids`` contains only token ids, so a trainer can memory-map it. Documents are sorted by ascending
  ``doc_id`` across shards. Ids take 16 bits if the vocabulary allows it, otherwise 32.
- ``index-N.mph`` indexes the keys that hash to partition N. It stores the key count, the perfect hash pilots, and one
  ``INDEX_ENTRY_DTYPE`` record per slot. Each entry includes a key fingerprint, used to reject keys not in the store.
- ``manifest.json`` is written last. A directory without it is an incomplete store.
"""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, chain, pairwise
from typing import NamedTuple
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    min_by,
    xxhash64,
    zeroifnull,
)

from quillcast.llm.perfect_hash import (
    PILOT_DTYPE,
    bucket_count,
    bucket_of,
    find_pilots,
    slot_of,
)
from quillcast.llm.tables import document_id, checkpoint_to_parquet, sanitised_text
from quillcast.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    binary_column,
    bounded_slices,
    list_column,
    lengths_to_offsets,
    equal_key_slices,
    splitmix64,
    text_slices,
)
from quillcast.llm.vocabularies import (
    read_definition,
    get_safe_splitter,
    whole_text_tokenizer,
)
from quillcast.llm.words import WordCache, spaced_words
from quillcast.operators.joins import lookup_join
from quillcast.sources import storage

KEYS_PER_INDEX = 100_000
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<u8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("n_tokens", "<i4"),
        ("shard", "<i4"),
    ]
)

_KEY_COUNT_DTYPE = np.dtype("<i8")
_LOCATION_SCHEMA = "doc_id long, start long, offset long, n_tokens int, shard int"
_PART_SEED, _FINGERPRINT_SEED = 21, 22
_WORD_CACHE_SIZE = 680_000
_WORDS_PER_CALL = 256
# No word contains a space after a non-whitespace character, so this special token safely delimits batched words.
_WORD_SEPARATOR = "~ "
_ABSENT = -1


def write_token_store(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    keys_per_index: int = KEYS_PER_INDEX,
) -> TokenStore:
    """Tokenize full texts with a ``tokenizer.json``, append ``end_id`` to each, and write a new store at ``path``.

    ``path`` must not exist yet and must be accessible to all executors. One shard is written per range partition, so
    the session's shuffle settings determine shard size. Files are renamed into place only once complete, and task
    retries are idempotent.

    A null or empty text is stored as ``end_id`` alone. Rows with duplicate keys are all stored, in deterministic
    order, and the index points to the first. Rows with a null key come last and are not indexed. Empty input produces
    an empty store. Other columns are ignored, regardless of name.
    """
    path = storage.qualify_path(documents.sparkSession, path)
    file_system, directory = _resolve_filesystem(path)
    if file_system.get_file_info(directory).type != FileType.NotFound:
        raise FileExistsError(f"{path} exists; a token store is written once")
    definition = read_definition(tokenizer_path)
    max_token_id = max(end_id, *whole_text_tokenizer(definition).get_vocab().values())
    id_type = "<u2" if max_token_id < 2**16 else "<u4"
    file_system.create_dir(directory)

    locations_df = checkpoint_to_parquet(
        _write_shards(documents, path, definition, end_id, id_type), "token-places"
    )
    n_documents, n_tokens = locations_df.agg(
        F.count("*"), zeroifnull(F.sum("n_tokens"))
    ).first()
    store = TokenStore(
        path,
        id_type,
        end_id,
        max(1, math.ceil(n_documents / keys_per_index)),
        n_documents,
        n_tokens,
    )
    _write_index(_with_global_offsets(locations_df), store)
    with _atomic_write(path, "manifest.json") as manifest:
        manifest.write(
            json.dumps(
                {name: getattr(store, name) for name in store._fields[1:]}
            ).encode()
        )
    return store


def open_token_store(path: str) -> TokenStore:
    with _open(path, "manifest.json") as manifest:
        return TokenStore(path, **json.loads(manifest.read()))


class TokenStore(NamedTuple):
    """A handle to a fully written token store."""

    path: str
    id_type: str
    end_id: int
    index_parts: int
    n_documents: int
    n_tokens: int

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes four small reads and no Spark job, regardless of store size."""
        key = np.array([doc_id], np.int64)
        with _open(self.path, _index_name(self.index_part(key)[0])) as index:
            n_keys = int(_read(index, _KEY_COUNT_DTYPE, 0, 1)[0])
            if not n_keys:
                return None
            pilot = _read(
                index,
                PILOT_DTYPE,
                _KEY_COUNT_DTYPE.itemsize
                + bucket_of(key, n_keys)[0] * PILOT_DTYPE.itemsize,
                1,
            )
            entry = _read(
                index,
                INDEX_ENTRY_DTYPE,
                _entries_offset(n_keys)
                + slot_of(key, pilot, n_keys)[0] * INDEX_ENTRY_DTYPE.itemsize,
                1,
            )
        if entry["fingerprint"][0] != splitmix64(key, _FINGERPRINT_SEED)[0]:
            return None
        return self._payload(entry["shard"][0], entry["offset"], entry["n_tokens"])

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each row of ``keys`` whose ``doc_id`` is stored.

        ``start`` is the document's global token offset. With ``packed``, ids are returned as binary, four bytes per id.
        """

        def lookup_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_partition = index = None
            for batch in batches:
                doc_ids = batch["doc_id"].to_numpy()
                partition_ids = batch["part"].to_numpy()
                for run in equal_key_slices(partition_ids):
                    if partition_ids[run.start] != loaded_partition:
                        loaded_partition = partition_ids[run.start]
                        index = self._load_index(partition_ids[run.start])
                    yield _lookup_locations(doc_ids[run], *index)

        def read_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard_rows in (
                batch[run]
                for batch in batches
                for run in equal_key_slices(batch["shard"].to_numpy())
            ):
                for chunk in bounded_slices(
                    lengths_to_offsets(shard_rows["n_tokens"].to_numpy()), SLICE_BYTES
                ):
                    rows = shard_rows[chunk]
                    lengths = rows["n_tokens"].to_numpy()
                    ids = self._payload(
                        rows["shard"][0].as_py(), rows["offset"].to_numpy(), lengths
                    ).astype("<i4")
                    offsets = lengths_to_offsets(lengths)
                    column = (
                        binary_column(ids, offsets * 4)
                        if packed
                        else list_column(ids, offsets)
                    )
                    yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", column
                    )

        # Rebalancing co-locates reads of the same file while still splitting partitions skewed by a hot key.
        requested_df = self.with_index_part(keys.select(document_id()).dropna()).hint(
            "rebalance", "part"
        )
        locations_df = requested_df.sortWithinPartitions("part").mapInArrow(
            lookup_partition, _LOCATION_SCHEMA
        )
        sorted_df = locations_df.hint("rebalance", "shard").sortWithinPartitions(
            "shard", "offset"
        )
        schema = f"doc_id long, start long, n_tokens int, ids {'binary' if packed else 'array<int>'}"
        return sorted_df.mapInArrow(read_tokens, schema).withColumn(
            "n_tokens", col("n_tokens").cast("long")
        )

    def index_part(self, keys: np.ndarray) -> np.ndarray:
        return (splitmix64(keys, _PART_SEED) % np.uint64(self.index_parts)).astype(
            np.int32
        )

    def with_index_part(self, df: DataFrame) -> DataFrame:
        @arrow_udf("int")
        def index_part_udf(keys: pa.Array) -> pa.Array:
            return pa.array(self.index_part(keys.fill_null(_ABSENT).to_numpy()))

        return df.withColumn("part", index_part_udf("doc_id"))

    def _load_index(self, partition_id: int) -> tuple[np.ndarray, np.ndarray]:
        with _open(self.path, _index_name(partition_id)) as index:
            n_keys = int(_read(index, _KEY_COUNT_DTYPE, 0, 1)[0])
            pilots = _read(
                index, PILOT_DTYPE, _KEY_COUNT_DTYPE.itemsize, bucket_count(n_keys)
            )
            return pilots, _read(
                index, INDEX_ENTRY_DTYPE, _entries_offset(n_keys), n_keys
            )

    def _payload(
        self, shard_id: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read the given documents' token ids from a shard, coalescing adjacent ranges into a single read."""
        id_type = np.dtype(self.id_type)
        with _open(self.path, _shard_name(shard_id)) as file:
            runs = equal_key_slices(offsets - lengths_to_offsets(lengths)[:-1])
            return np.concatenate(
                [
                    _read(
                        file,
                        id_type,
                        offsets[run.start] * id_type.itemsize,
                        lengths[run].sum(),
                    )
                    for run in runs
                ]
            )


def _lookup_locations(
    keys: np.ndarray, pilots: np.ndarray, entries: np.ndarray
) -> pa.RecordBatch:
    """Return the locations of the keys found in one index partition."""
    n_keys = len(entries)
    keys = keys if n_keys else keys[:0]
    candidates = entries[slot_of(keys, pilots[bucket_of(keys, n_keys)], n_keys)]
    is_match = candidates["fingerprint"] == splitmix64(keys, _FINGERPRINT_SEED)
    return pa.record_batch(
        {"doc_id": keys[is_match]}
        | {name: candidates[name][is_match] for name in INDEX_ENTRY_DTYPE.names[1:]}
    )


class _Encoder:
    """A per-worker tokenizer. When word-by-word encoding is safe, only cache misses are tokenized."""

    def __init__(self, definition: str, id_type: str, by_word: bool) -> None:
        self._tokenizer = whole_text_tokenizer(definition)
        self._id_type = np.dtype(id_type)
        self._by_word = by_word
        self._known = WordCache(_WORD_CACHE_SIZE)
        # Each task has one core, so the tokenizers thread pool would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if by_word:
            self._tokenizer.add_special_tokens([_WORD_SEPARATOR])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._by_word:
            text_tokens = [self._ids(text) for text in texts.to_pylist()]
            return np.concatenate(text_tokens).astype(
                self._id_type
            ), lengths_to_offsets([len(ids) for ids in text_tokens])
        words = spaced_words(texts)
        distinct_words = words.spellings()
        encoded = list(map(self._known.get, distinct_words))
        for miss_indices in batched(
            (i for i, ids in enumerate(encoded) if ids is None), _WORDS_PER_CALL
        ):
            for i, ids in zip(
                miss_indices,
                self._encode_each([distinct_words[i] for i in miss_indices]),
                strict=True,
            ):
                encoded[i] = self._known.remember(distinct_words[i], ids)
        data, offsets = words.joined(encoded)
        return data.view(self._id_type), offsets // self._id_type.itemsize

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        ids = self._ids(_WORD_SEPARATOR.encode().join(words).decode())
        separators = np.flatnonzero(ids == self._tokenizer.token_to_id(_WORD_SEPARATOR))
        data = ids.astype(self._id_type).tobytes()
        width = self._id_type.itemsize
        return [
            data[prev + width : end]
            for prev, end in pairwise(
                [-width, *(separators * width).tolist(), len(data)]
            )
        ]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int64,
        )


def _write_shards(
    documents: DataFrame, path: str, definition: str, end_id: int, id_type: str
) -> DataFrame:
    """Write the shards and return each document's location.

    Texts are shuffled before tokenization because range partitioning evaluates its input twice.
    """
    encoder = WorkerSingleton(
        documents.sparkSession,
        _Encoder,
        definition,
        id_type,
        get_safe_splitter(definition) is spaced_words,
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        shard_id = TaskContext.get().partitionId()
        tokens_written = 0
        if first_batch is None:
            return
        with _atomic_write(path, _shard_name(shard_id)) as file:
            for rows in (
                batch[chunk]
                for batch in chain([first_batch], batches)
                for chunk in text_slices(batch["text"])
            ):
                ids, offsets = encoder.get().encode(rows["text"])
                file.write(np.insert(ids, offsets[1:], end_id))
                offsets = tokens_written + offsets + np.arange(len(offsets))
                tokens_written = offsets[-1]
                columns = [
                    rows["doc_id"],
                    offsets[:-1],
                    np.diff(offsets).astype("i4"),
                    np.full(len(rows), shard_id, "i4"),
                ]
                yield pa.record_batch(
                    columns, names=["doc_id", "offset", "n_tokens", "shard"]
                )

    # The text hash acts as a salt, so range partitioning can split many rows with a duplicate or null key.
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    texts_df = documents.select(document_id(), sanitised_text().alias("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(
        write_partition, "doc_id long, offset long, n_tokens int, shard int"
    )


def _with_global_offsets(locations_df: DataFrame) -> DataFrame:
    # The unpartitioned window is safe because its input has only one row per shard.
    sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    offsets_df = sizes_df.select(
        "shard",
        (F.sum("size").over(Window.orderBy("shard")) - col("size")).alias("base"),
    )
    return (
        lookup_join(locations_df, offsets_df, ["shard"])
        .withColumn("start", col("base") + col("offset"))
        .drop("base")
    )


def _write_index(locations_df: DataFrame, store: TokenStore) -> None:
    fields = INDEX_ENTRY_DTYPE.names[1:]

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [
            np.column_stack([batch[name].to_numpy() for name in ("doc_id", *fields)])
            for batch in batches
        ]
        keys, *values = np.concatenate(
            [np.zeros((0, 1 + len(fields)), np.int64), *rows]
        ).T
        pilots = find_pilots(keys)
        entries = np.zeros(len(keys), INDEX_ENTRY_DTYPE)
        slots = slot_of(keys, pilots[bucket_of(keys, len(keys))], len(keys))
        for name, column in zip(
            INDEX_ENTRY_DTYPE.names, [splitmix64(keys, _FINGERPRINT_SEED), *values]
        ):
            entries[name][slots] = column
        with _atomic_write(
            store.path, _index_name(TaskContext.get().partitionId())
        ) as file:
            file.write(
                np.array(len(keys), _KEY_COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + entries.tobytes()
            )
        yield pa.record_batch({"n_keys": [len(keys)]})

    deduped_df = (
        locations_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(*[min_by(x, "start").alias(x) for x in fields])
    )
    partitioned_df = store.with_index_part(deduped_df).repartitionById(
        store.index_parts, "part"
    )
    partitioned_df.mapInArrow(write_partition, "n_keys long").write.format("noop").mode(
        "append"
    ).save()


def _shard_name(shard_id: int) -> str:
    return f"shard-{shard_id:07d}.ids"


def _index_name(partition_id: int) -> str:
    return f"index-{partition_id:07d}.mph"


def _entries_offset(n_keys: int) -> int:
    return _KEY_COUNT_DTYPE.itemsize + bucket_count(n_keys) * PILOT_DTYPE.itemsize


def _read(
    file: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        file.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, int(count)
    )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    if not urlparse(path).scheme:
        return LocalFileSystem(), os.path.abspath(path)
    try:
        return FileSystem.from_uri(re.sub("^s3a:", "s3:", path))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, OSError) as error:
        requirement = "a shared mount, or a file system that PyArrow can open: s3:, gs:, or hdfs: with libhdfs installed"
        raise ValueError(
            f"tasks cannot keep a token store at {path}; it needs {requirement}"
        ) from error


def _open(path: str, name: str) -> pa.NativeFile:
    file_system, directory = _resolve_filesystem(path)
    return file_system.open_input_file(f"{directory}/{name}")


@contextmanager
def _atomic_write(path: str, name: str) -> Iterator[pa.NativeFile]:
    file_system, directory = _resolve_filesystem(path)
    temp_path = f"{directory}/.{name}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path, compression=None) as file:
        yield file
    file_system.move(temp_path, f"{directory}/{name}")
