"""Sharded storage for word vectors too large to broadcast, written once to a folder mounted on every executor.

Spark hash-partitions the words into shards and sorts each shard. A task then reads only the vectors for its current
chunk of questions. Vectors are therefore never shuffled, cached or stored with a question, and task memory does not
depend on vocabulary size.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import conv, isnotnull, sha2, substring

from quillcast.operators.arrow import chunks, to_float32, to_matrix

WORDS_PER_SHARD = 50_000

_KEY_DTYPE = np.dtype("S16")
_VECTOR_DTYPE = np.dtype("<f4")


@dataclass(frozen=True)
class VectorFiles:
    """On-disk vector store. Each shard has a file of ascending keys and a file of their vectors in the same order."""

    folder: str
    shards: int
    width: int

    @classmethod
    def write(cls, words: DataFrame, width: int, folder: str) -> VectorFiles:
        """Write the ``vector`` of each distinct ``token`` to a new ``folder``. ``words`` should be materialised."""
        store = cls(folder, max(1, math.ceil(words.count() / WORDS_PER_SHARD)), width)
        key = substring(sha2("token", 256), 1, 2 * _KEY_DTYPE.itemsize)
        shard = conv(substring("key", 1, 8), 16, 10).cast("long") % store.shards
        keyed_df = words.where(isnotnull("token")).select(key.alias("key"), "vector")
        sorted_df = keyed_df.repartitionById(
            store.shards, shard.cast("int")
        ).sortWithinPartitions("key")
        os.makedirs(folder)
        sorted_df.mapInArrow(store._write_shard, "words long").collect()
        return store

    def vectors_of(self, tokens: Sequence[str]) -> np.ndarray:
        """Return a matrix with one vector per token, using zeros for unknown tokens."""
        keys = np.frombuffer(
            b"".join(
                sha256(token.encode()).digest()[: _KEY_DTYPE.itemsize]
                for token in tokens
            ),
            _KEY_DTYPE,
        )
        shards = keys.view(">u4")[:: _KEY_DTYPE.itemsize // 4] % self.shards
        vectors = np.zeros((len(keys), self.width), _VECTOR_DTYPE)
        row_bytes = self.width * _VECTOR_DTYPE.itemsize
        for shard in np.unique(shards):
            shard_keys = np.load(f"{self.folder}/{shard}.keys", mmap_mode="r")
            token_idx = np.flatnonzero(shards == shard)
            positions = np.searchsorted(shard_keys, keys[token_idx])
            found = positions < len(shard_keys)
            found[found] = shard_keys[positions[found]] == keys[token_idx[found]]
            # Memory-mapping this file too would add every accessed page to the worker's resident memory.
            with open(f"{self.folder}/{shard}.vectors", "rb", buffering=0) as file:
                data = b"".join(
                    [
                        os.pread(file.fileno(), row_bytes, offset)
                        for offset in (positions[found] * row_bytes).tolist()
                    ]
                )
            vectors[token_idx[found]] = np.frombuffer(data, _VECTOR_DTYPE).reshape(
                -1, self.width
            )
        return vectors

    def _write_shard(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write one shard to temporary files and rename them when complete, so task retries are idempotent."""
        path = f"{self.folder}/{TaskContext.get().partitionId()}"
        attempt_id = uuid.uuid4().hex
        keys = []
        with open(f"{path}.vectors.{attempt_id}", "wb") as file:
            for chunk in chunks(batches):
                keys += map(bytes.fromhex, chunk["key"].to_pylist())
                file.write(
                    to_float32(to_matrix(chunk["vector"]))
                    .astype(_VECTOR_DTYPE, copy=False)
                    .tobytes()
                )
        with open(f"{path}.keys.{attempt_id}", "wb") as file:
            np.save(file, np.array(keys, _KEY_DTYPE))
        for suffix in ("vectors", "keys"):
            os.replace(f"{path}.{suffix}.{attempt_id}", f"{path}.{suffix}")
        yield pa.record_batch({"words": [len(keys)]})
