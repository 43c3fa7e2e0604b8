"""Near-duplicate clustering with banded locality-sensitive hashing (LSH), without materialising each bucket's pairs.

1. Exact duplicates are reduced to one *representative* document.
2. Representatives that share a band form a bucket, whose smallest id is its *pivot*. Buckets with the same pivot form
   a *neighbourhood*, so every candidate pair lies within a neighbourhood.
3. Each document is compared with its closest pivot. This resolves a group of near-identical documents of any size in
   linear time.
4. Neighbourhoods that still span several clusters are split into blocks of bounded size. A *tile* is one block or a
   pair of blocks. Its cross-cluster candidate pairs are compared in a single task, which emits only links that merge
   clusters. Tiles within a neighbourhood's largest cluster are skipped, since they cannot merge anything.

Bucket sizes are not capped. Shared boilerplate can fill a neighbourhood with dissimilar documents, and the number of
tiles grows quadratically with their count. Three lossless pruning steps therefore run before tiling, each only if an
oversized neighbourhood remains: drop members that provably match no other, regroup the rest by their rarest tokens,
and compare each with its new pivot.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from quillcast.llm.components import connected_components
from quillcast.llm.rare_tokens import TokenOverlapBound, rare_token_groups
from quillcast.llm.tables import (
    document_id,
    filter_by_key,
    checkpoint_to_parquet,
    sanitised_text,
)
from quillcast.llm.tasks import (
    binary_as_matrix,
    matrix_as_binary,
    equal_key_slices,
    splitmix64,
    make_length_bucketed_udf,
)
from quillcast.operators.arrow import to_lists, to_matrix
from quillcast.operators.joins import salted_join
from quillcast.session import materialize

# Target total weight per block. A document weighs 1, plus 1 for every _SIZE_PER_WEIGHT units of its size.
BLOCK_WEIGHT = 512
CROWDED_BLOCKS = 8
MAX_BANDS = 63
_SIZE_PER_WEIGHT = 400
_TILE_KEYS = ("pivot", "left", "right")
_ALL_BANDS = -1
_SKETCH_SCHEMA = "size long, digest binary, sketch binary, bands array<long>"


class Sketches(NamedTuple):
    """The content size, content digest, sketch bytes and LSH band keys of each text, one row per text."""

    sizes: np.ndarray
    digests: list[bytes]
    sketches: np.ndarray
    bands: np.ndarray


class SimilarityMeasure(TokenOverlapBound, Protocol):
    """A text similarity measure that supports locality-sensitive sketches."""

    def sketch(self, texts: pa.Array) -> Sketches: ...

    def plausible(
        self,
        sizes: np.ndarray,
        sketches: np.ndarray,
        row: int,
        candidate_rows: np.ndarray,
    ) -> np.ndarray:
        """Return the ``candidate_rows`` that may be similar to ``row``, based on sketches alone."""

    def content(self, text: str):
        """Convert a text to the representation that ``confirms`` compares."""

    def confirms(self, left, right) -> bool: ...

    def loners(self, documents: DataFrame) -> DataFrame:
        """Return the ``doc_id`` of documents that a linear-time check proves are not similar to any other."""


def band_keys(bands: np.ndarray) -> np.ndarray:
    """Hash an array of shape [text, band, value] to one key per text and band, with the band index in the low bits."""
    keys = np.zeros(bands.shape[:2], np.uint64)
    for values in np.moveaxis(bands, 2, 0):
        keys = splitmix64(keys + values)
    return keys.view(np.int64) & ~MAX_BANDS | np.arange(bands.shape[1])


def cluster_duplicates(documents: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return each document's ``doc_id``, content ``size`` and ``component_id`` (the smallest id in its cluster)."""

    def compute_sketches(texts: pa.Array) -> pa.Array:
        result = measure.sketch(texts)
        digests = pa.array(result.digests, pa.binary())
        columns = [
            result.sizes,
            digests,
            matrix_as_binary(result.sketches),
            to_lists(result.bands),
        ]
        return pa.StructArray.from_arrays(
            columns, ["size", "digest", "sketch", "bands"]
        )

    sketch_col = make_length_bucketed_udf(compute_sketches, _SKETCH_SCHEMA)(
        "text"
    ).alias("made")
    texts = documents.select(document_id(), sanitised_text().alias("text"))
    fingerprints = checkpoint_to_parquet(
        texts.select("doc_id", sketch_col).select("doc_id", "made.*").drop("sketch"),
        "sketches",
    )
    representatives = checkpoint_to_parquet(
        fingerprints.where("size > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("doc_id"), any_value("bands").alias("bands")),
        "originals",
    )
    members = materialize(_build_neighbourhoods(representatives))
    candidate_texts = filter_by_key(
        texts, col("doc_id"), members.select("doc_id"), "semi"
    ).distinct()
    candidates = checkpoint_to_parquet(
        candidate_texts.select("*", sketch_col)
        .select("doc_id", "text", "made.*")
        .drop("digest"),
        "candidates",
    )

    clusters = connected_components(
        _find_verified_links(_build_pivot_tiles(members), candidates, measure)
    )
    members, layouts, clusters = _prune_large_neighbourhoods(
        _with_cluster_ids(members, clusters), clusters, candidates, measure
    )
    new_links = _find_verified_links(
        _prefilter_tiles(_build_non_core_tiles(members, layouts), candidates, measure),
        candidates,
        measure,
    )
    clusters = connected_components(clusters.union(new_links))

    component_id = coalesce("component_id", "doc_id").alias("component_id")
    clusters_by_digest = representatives.join(
        clusters.hint("merge"), "doc_id", "left"
    ).select("digest", component_id)
    return salted_join(
        fingerprints.drop("bands"), clusters_by_digest, ["digest"], "left"
    ).select("doc_id", "size", component_id)


def _build_neighbourhoods(representatives: DataFrame) -> DataFrame:
    """Return the members of each ``pivot``, including itself, with a bit ``mask`` of the bands that assigned them."""
    weight = least(floor(col("size") / _SIZE_PER_WEIGHT) + 1, lit(BLOCK_WEIGHT)).alias(
        "weight"
    )
    doc_bands = representatives.select("doc_id", weight, explode("bands").alias("band"))
    buckets = doc_bands.groupBy("band").agg(
        F.min("doc_id").alias("pivot"), count("*").alias("members")
    )
    shared_buckets = buckets.where("members > 1").drop("members")
    mask = bit_or(expr(f"shiftleft(1L, int(band & {MAX_BANDS}))")).alias("mask")
    return (
        salted_join(doc_bands, shared_buckets, ["band"])
        .groupBy("pivot", "doc_id")
        .agg(mask, F.max("weight").alias("weight"))
    )


def _block_count(weight: Column) -> Column:
    return ceil(weight / BLOCK_WEIGHT)


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that compare each document with the pivot it shares the most bands with. The pivot is block -1."""
    closest_pivot = min_by("pivot", struct(-bit_count("mask"), "pivot")).alias("pivot")
    assignments = materialize(
        members.where("doc_id != pivot").groupBy("doc_id", "weight").agg(closest_pivot)
    )
    pivots = materialize(
        assignments.groupBy("pivot").agg(_block_count(F.sum("weight")).alias("blocks"))
    )
    block = pmod(xxhash64("doc_id"), "blocks")
    member_rows = salted_join(assignments, pivots, ["pivot"]).select(
        "pivot", block, block, "doc_id"
    )
    pivot_rows = pivots.select(
        "pivot", explode(sequence(lit(0), col("blocks") - 1)), lit(-1), "pivot"
    )
    tiles = member_rows.union(pivot_rows).toDF("pivot", "right", "block", "doc_id")
    return tiles.withColumns(
        {"left": lit(-1), "class": col("doc_id"), "mask": lit(_ALL_BANDS).cast("long")}
    )


def _with_cluster_ids(members: DataFrame, clusters: DataFrame) -> DataFrame:
    joined = members.join(clusters.hint("merge"), "doc_id", "left")
    return materialize(
        joined.select(
            *members.columns, coalesce("component_id", "doc_id").alias("class")
        )
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Find the largest cluster (*core*) of each multi-cluster neighbourhood, and count the core and non-core blocks."""
    cluster_weights = members.groupBy("pivot", "class").agg(
        F.sum("weight").alias("weight")
    )
    return materialize(
        cluster_weights.groupBy("pivot")
        .agg(
            F.max(struct("weight", "class")).alias("core"),
            F.sum("weight").alias("total"),
        )
        .where("total > core.weight")
        .select(
            "pivot",
            col("core.class").alias("core_class"),
            _block_count(col("core.weight")).alias("inner"),
            _block_count(col("total") - col("core.weight")).alias("outer"),
        )
    )


def _prune_large_neighbourhoods(
    members: DataFrame,
    clusters: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Prune neighbourhoods that are too expensive to tile, and return the updated members, layouts and clusters."""

    def get_candidates(oversized: DataFrame) -> DataFrame:
        return filter_by_key(
            candidates, col("doc_id"), oversized.select("doc_id"), "semi"
        )

    def drop_singletons(
        oversized: DataFrame, others: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        remaining = filter_by_key(
            oversized, col("doc_id"), measure.loners(get_candidates(oversized)), "anti"
        )
        return materialize(others.union(remaining)), clusters

    def regroup_by_rare_tokens(
        oversized: DataFrame, others: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        weight = F.max("weight").alias("weight")
        mask = bit_or("mask").alias("mask")
        distinct_docs = (
            oversized.groupBy("doc_id", "class")
            .agg(weight)
            .withColumn("mask", lit(_ALL_BANDS).cast("long"))
        )
        regrouped = rare_token_groups(get_candidates(oversized), measure).join(
            distinct_docs.hint("merge"), "doc_id"
        )
        merged = (
            others.unionByName(regrouped)
            .groupBy("pivot", "doc_id", "class")
            .agg(mask, weight)
        )
        return materialize(merged.select(others.columns)), clusters

    def link_to_pivots(
        oversized: DataFrame, others: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        merged_clusters = connected_components(
            clusters.union(
                _find_verified_links(_build_pivot_tiles(oversized), candidates, measure)
            )
        )
        return (
            _with_cluster_ids(others.union(oversized).drop("class"), merged_clusters),
            merged_clusters,
        )

    layouts = _plan_block_layouts(members)
    for prune_step in (drop_singletons, regroup_by_rare_tokens, link_to_pivots):
        oversized_pivots = layouts.where(col("outer") > CROWDED_BLOCKS).select("pivot")
        if not oversized_pivots.count():
            break
        members, clusters = prune_step(
            *(
                filter_by_key(members, col("pivot"), oversized_pivots, how)
                for how in ("semi", "anti")
            )
        )
        layouts = _plan_block_layouts(members)
    return members, layouts, clusters


def _build_non_core_tiles(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that cover every pair in each neighbourhood, except pairs within its core."""
    in_core = col("class") == col("core_class")
    doc_hash = xxhash64("doc_id")
    outer = col("outer")
    block = when(in_core, outer + pmod(doc_hash, "inner")).otherwise(
        pmod(doc_hash, outer)
    )
    partner_blocks = sequence(
        lit(0), when(in_core, outer).otherwise(outer + col("inner")) - 1
    )
    tile_rows = salted_join(members, layouts, ["pivot"]).select(
        "pivot",
        "doc_id",
        "class",
        "mask",
        block.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    tile_key_cols = {
        "left": least("block", "partner"),
        "right": greatest("block", "partner"),
    }
    return tile_rows.withColumns(tile_key_cols).drop("partner")


def _prefilter_tiles(
    tiles: DataFrame, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Keep rows whose sketch has a possible match in the same tile, so that only their texts need to be shuffled."""
    columns = tiles.columns

    def filter_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in _align_batches_to_tiles(batches):
            has_candidate = np.zeros(len(batch), bool)
            for tile_slice in tile_slices:
                for row, candidate_rows in _iter_candidate_pairs(
                    batch[tile_slice], batch["class"][tile_slice].to_numpy(), measure
                ):
                    has_candidate[tile_slice.start + row] = has_candidate[
                        tile_slice.start + candidate_rows
                    ] = True
            yield batch.select(columns).filter(has_candidate)

    return _partition_by_tile(tiles, candidates.drop("text")).mapInArrow(
        filter_partition, tiles.schema
    )


def _find_verified_links(
    tiles: DataFrame, candidates: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    """Return verified links between clusters. A tile with n clusters produces at most n - 1 links."""

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, tile_slices in _align_batches_to_tiles(batches):
            links = [
                link
                for tile_slice in tile_slices
                for link in _spanning_links(batch[tile_slice], measure)
            ]
            yield pa.record_batch(
                list(np.array(links, np.int64).reshape(-1, 2).T.copy()),
                names=["one", "other"],
            )

    return _partition_by_tile(tiles, candidates).mapInArrow(
        verify_partition, "one long, other long"
    )


def _partition_by_tile(tiles: DataFrame, candidates: DataFrame) -> DataFrame:
    joined = tiles.join(candidates.hint("merge"), "doc_id")
    return joined.repartition(*_TILE_KEYS).sortWithinPartitions(
        *_TILE_KEYS, "block", "doc_id"
    )


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Realign batches to tile boundaries, yielding each batch with the row slices of its tiles."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        *tile_slices, last_slice = equal_key_slices(
            *(batch[name].to_numpy() for name in _TILE_KEYS)
        )
        yield batch[: last_slice.start], tile_slices
        pending = batch[last_slice]
    if pending is not None:
        yield pending, [slice(0, len(pending))]


def _iter_candidate_pairs(
    tile: pa.RecordBatch, cluster_ids: np.ndarray, measure: SimilarityMeasure
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield rows with their candidate matches in other clusters.

    Each pair is assigned to the neighbourhood of the first band it shares.
    """
    bands = to_matrix(tile["bands"])
    sketches = binary_as_matrix(tile["sketch"], np.uint8)
    sizes = tile["size"].to_numpy()
    masks = tile["mask"].to_numpy()
    left_block = tile["left"][0].as_py()
    is_single_block = left_block == tile["right"][0].as_py()
    n_left = np.count_nonzero(tile["block"].to_numpy() == left_block)
    for row in range(n_left):
        start = row + 1 if is_single_block else n_left
        candidate_rows = start + np.flatnonzero(cluster_ids[start:] != cluster_ids[row])
        band_matches = bands[candidate_rows] == bands[row]
        candidate_rows = candidate_rows[
            band_matches.any(axis=1)
            & (masks[row] >> band_matches.argmax(axis=1) & 1 == 1)
        ]
        if len(candidate_rows) and len(
            candidate_rows := measure.plausible(sizes, sketches, row, candidate_rows)
        ):
            yield row, candidate_rows


def _spanning_links(
    tile: pa.RecordBatch, measure: SimilarityMeasure
) -> Iterator[tuple[int, int]]:
    cluster_ids = tile["class"].to_numpy().copy()
    texts = tile["text"]
    get_content = cache(lambda row: measure.content(texts[row].as_py()))
    for row, candidate_rows in _iter_candidate_pairs(tile, cluster_ids, measure):
        for candidate in candidate_rows.tolist():
            if cluster_ids[row] != cluster_ids[candidate] and measure.confirms(
                get_content(row), get_content(candidate)
            ):
                min_id, max_id = sorted((cluster_ids[row], cluster_ids[candidate]))
                cluster_ids[cluster_ids == max_id] = min_id
                yield min_id, max_id
