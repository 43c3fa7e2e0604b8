"""Minimal perfect hashing of integer keys using the hash-and-displace algorithm.

Keys are hashed into buckets of about two. Each bucket has a *pilot*: a seed that maps its keys to free slots or, if
negative, the encoded slot of the bucket's only key. The n keys map to slots 0 to n - 1, and a lookup reads one pilot.
"""

from __future__ import annotations

import numpy as np

from quillcast.llm.tasks import splitmix64

PILOT_DTYPE = np.dtype("<i4")
_BUCKET_SEED, _SLOT_SEED = 11, 12


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def bucket_of(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (splitmix64(keys, _BUCKET_SEED) % np.uint64(bucket_count(n_keys))).astype(
        np.int64
    )


def slot_of(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. An unknown key maps to the slot of some other key."""
    displaced = splitmix64(
        splitmix64(keys, _SLOT_SEED) ^ splitmix64(pilots)
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, -1 - pilots, displaced.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find each bucket's pilot for distinct keys, placing the largest buckets first while most slots are free."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash needs distinct keys")
    buckets = bucket_of(keys, n_keys)
    order = np.argsort(buckets, kind="stable")
    keys, buckets = keys[order], buckets[order]
    sizes = np.bincount(buckets)[buckets]
    pilots = np.zeros(bucket_count(n_keys), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)

    for size in range(sizes.max(initial=0), 1, -1):
        bucket_keys = keys[sizes == size].reshape(-1, size)
        pending = buckets[sizes == size][::size]
        pilot = 0
        while len(pending):
            slots = slot_of(bucket_keys, np.array([pilot]), n_keys)
            candidates = np.flatnonzero(~occupied[slots].any(axis=1))
            _, inverse, slot_counts = np.unique(
                slots[candidates].ravel(), return_inverse=True, return_counts=True
            )
            placed = candidates[
                (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            ]
            pilots[pending[placed]], occupied[slots[placed]] = pilot, True
            bucket_keys = np.delete(bucket_keys, placed, axis=0)
            pending = np.delete(pending, placed)
            pilot = pilot + 1

    pilots[buckets[sizes == 1]] = -1 - np.flatnonzero(~occupied)
    return pilots
