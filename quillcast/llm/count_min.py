"""Count-min sketch (Cormode and Muthukrishnan, 2005) for identifying digests that occur only once in a table.

Each occurrence increments one counter in every row of the sketch, and a digest's estimated count is the minimum of
its counters. The sketch never underestimates, so an estimate of one guarantees uniqueness. Since that is the only
query needed, counters saturate at two and are transferred as one bit each.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quillcast.llm.tasks import binary_as_matrix, binary_column, splitmix64

SKETCH_BYTES = 64 * 1024 * 1024

# With these settings, about 1% of unique digests are false positives (reported as possible duplicates).
_COUNTERS_PER_DIGEST = 12
_MAX_SKETCH_DEPTH = 3
_STRIPE_BYTES = 512 * 1024
_BATCHES_PER_CHUNK = 32


class CountMinSketch(NamedTuple):
    """Sketch of ``rows`` by ``width`` counters. The ``reached_two`` bitmap marks counters with a count of two or more."""

    rows: int
    width: int
    reached_two: np.ndarray | None = None

    def counters(self, digests: pa.Array) -> np.ndarray:
        """Return the flat counter index of each 16-byte digest in each sketch row, indexed as [row, digest]."""
        high, low = binary_as_matrix(digests, np.uint64).T
        buckets = [
            splitmix64(splitmix64(high, row) + low) % np.uint64(self.width)
            for row in range(self.rows)
        ]
        return np.array(buckets, np.int64) + self.width * np.arange(self.rows)[:, None]

    def may_repeat(self, digests: pa.Array) -> np.ndarray:
        """Check whether each digest's estimated count is at least two. False guarantees at most one occurrence."""
        indices = self.counters(digests)
        return (self.reached_two[indices >> 3] >> (indices & 7) & 1).all(axis=0)


def build_count_min_sketch(
    digests: DataFrame, expected_rows: int, max_bytes: int = SKETCH_BYTES
) -> CountMinSketch:
    """Build a sketch from a single-column DataFrame of about ``expected_rows`` digests.

    The sketch grows with the input up to ``max_bytes``, which caps the data collected or broadcast. By default it
    identifies 99% of unique digests among 45 million and 90% among 110 million. A more saturated sketch identifies
    fewer, but never reports a duplicate as unique. Tasks pre-aggregate their rows, then one task merges each stripe.
    """
    num_bytes = max(
        1, min(max_bytes, math.ceil(expected_rows * _COUNTERS_PER_DIGEST / 8))
    )
    depth = max(
        1,
        min(
            _MAX_SKETCH_DEPTH,
            round(8 * num_bytes / max(1, expected_rows) * math.log(2)),
        ),
    )
    sketch = CountMinSketch(depth, 8 * num_bytes // depth)
    stripe_bytes = min(
        _STRIPE_BYTES,
        math.ceil(num_bytes / digests.sparkSession.sparkContext.defaultParallelism),
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(filter(len, batches), _BATCHES_PER_CHUNK):
            indices, counts = np.unique(
                np.hstack([sketch.counters(batch[0]) for batch in chunk]),
                return_counts=True,
            )
            stripes, positions = np.divmod(indices, 8 * stripe_bytes)
            entries = (2 * positions + (counts > 1)).astype(np.uint32)
            stripes, starts = np.unique(stripes.astype(np.int32), return_index=True)
            offsets = np.append(starts, len(entries)) * entries.itemsize
            yield pa.record_batch(
                {
                    "stripe": stripes,
                    "entries": binary_column(entries.tobytes(), offsets),
                }
            )

    def merge_stripe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(8 * stripe_bytes, np.uint8)
        stripe = None
        for batch in filter(len, batches):
            stripe = batch["stripe"][:1]
            for entries in batch["entries"].to_pylist():
                positions, is_repeated = np.divmod(np.frombuffer(entries, np.uint32), 2)
                counters[positions] = np.minimum(
                    counters[positions] + 1 + is_repeated, 2
                )
        if stripe is not None:
            yield pa.record_batch(
                {
                    "stripe": stripe,
                    "bits": [np.packbits(counters > 1, bitorder="little").tobytes()],
                }
            )

    bitmap = np.zeros((math.ceil(num_bytes / stripe_bytes), stripe_bytes), np.uint8)
    partials = digests.mapInArrow(
        count_partition, "stripe int, entries binary"
    ).repartitionById(len(bitmap), "stripe")
    for stripe, bits in partials.mapInArrow(
        merge_stripe, "stripe int, bits binary"
    ).collect():
        bitmap[stripe] = np.frombuffer(bits, np.uint8)
    return sketch._replace(reached_two=bitmap.ravel())
