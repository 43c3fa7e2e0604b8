"""Build a trie of conversation turn prefixes to estimate the savings from prefix caching or tree packing.

Most prefixes belong to a single conversation. A count-min sketch of all prefix digests proves this for nearly all of
them. These *tail* nodes need no aggregation, so they are emitted from their current partition. Only potentially shared
prefixes are shuffled and aggregated exactly.

Subtree totals are computed without iterating over levels. Each node is *owned* by the conversation with the smallest id
that passes through it, and a conversation owns every node on its path from some depth onward. A subtree total is
therefore a sum over the conversations at the subtree's root, based on which descendant nodes each one owns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    sha2,
    shiftright,
    sort_array,
    when,
)

from quillcast.llm.count_min import SKETCH_BYTES, CountMinSketch, build_count_min_sketch
from quillcast.llm.prefix_digests import EMPTY_PREFIX, Prefixes, compute_prefix_digests
from quillcast.llm.tables import skew_join, checkpoint_to_parquet
from quillcast.llm.tasks import WorkerSingleton
from quillcast.operators.joins import salted_join

_CHUNK_BITS = 10


class PrefixTrie:
    """A conversation trie: its ``nodes``, and ``ends``, which maps each ``conv_id`` to its final ``prefix``.

    Each node has a digest (``prefix``), a ``depth``, and the smallest conversation id at the node (``conv_id``) and at
    its parent (``parent_conv_id``). ``n_convs`` and ``n_children`` count its conversations and children. ``n_ends``
    counts the conversations that end at the node, and ``first_end`` is their smallest id. Two columns cover the
    subtree, including the node itself: ``n_leaves`` counts its leaves, and ``saved_chars`` sums the code points of each
    node's last turn, multiplied by that node's ``n_convs - 1``.

    A row of ``ends`` is flagged ``shared`` unless the sketch proves that no other conversation has that prefix.
    """

    def __init__(self, grouped: DataFrame, tails: DataFrame, ends: DataFrame) -> None:
        self._grouped = grouped
        self._tails = tails
        self.ends = ends

    def nodes(self) -> DataFrame:
        return self._with_parents(self._grouped)

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the conversation ids that end at each node.

        Ids are sorted ascending and joined as comma-separated decimals. Long lists are serialised in chunks across
        tasks and hashed incrementally, so a full list is never held in memory.
        """
        ids = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        ).alias("ids")
        chunk = shiftright("conv_id", _CHUNK_BITS).alias("chunk")
        chunks = self.ends.where("shared").groupBy("prefix", chunk).agg(ids)
        sorted_chunks = (
            chunks.repartition("prefix")
            .sortWithinPartitions("prefix", "chunk")
            .drop("chunk")
        )
        digests = sorted_chunks.mapInArrow(
            _hash_lists, "prefix binary, ends_sha256 string"
        )
        fallback_digest = sha2(coalesce(col("first_end").cast("string"), lit("")), 256)
        nodes = self._with_parents(
            self._grouped.join(digests.hint("merge"), "prefix", "left")
        )
        return nodes.withColumn("ends_sha256", coalesce("ends_sha256", fallback_digest))

    def _with_parents(self, grouped: DataFrame) -> DataFrame:
        """Return all nodes with ``parent_conv_id``. Only a tail's first node is joined; the rest avoid the shuffle."""
        tail_roots, tail_descendants = (
            _build_singleton_nodes(self._tails.where(col("parent_shared") == is_root))
            for is_root in (True, False)
        )
        parents = self._grouped.where("n_convs > 1 AND n_children > 0")
        parents = parents.selectExpr(
            "prefix AS parent", "conv_id AS parent_conv_id", "n_children AS load"
        )
        children = grouped.unionByName(tail_roots, allowMissingColumns=True)
        joined = skew_join(children, parents, ["parent"], "load", "left")
        parent_conv_id = when(
            col("depth") > 0, coalesce("parent_conv_id", "conv_id")
        ).alias("parent_conv_id")
        return joined.unionByName(tail_descendants, allowMissingColumns=True).select(
            *grouped.drop("parent").columns, parent_conv_id
        )


def build_prefix_trie(
    conversations: DataFrame,
    order: Sequence[str] = ("turn",),
    ids: DataFrame | None = None,
    sketch_bytes: int = SKETCH_BYTES,
) -> PrefixTrie:
    """Build a prefix trie from rows of ``conv_id``, ``role`` and ``text``, sorting turns by the ``order`` columns.

    Each distinct sequence of leading turns is a node that contains the conversations starting with it. The root is the
    empty sequence. Two turns are equal if their roles and full texts match. Every ``conv_id`` in ``ids`` is included in
    the root, even if it has no turns.

    Null roles and texts are treated as empty, nulls sort first, and rows with a null ``conv_id`` are ignored. Ties are
    broken by turn hash, and duplicate rows count as repeated turns. With no conversations, the trie has no nodes, not
    even a root. Other columns are ignored. ``sketch_bytes`` affects the shuffle size but never the result.
    """
    digests = compute_prefix_digests(conversations, order, ids)
    prefixes = _flag_shared_prefixes(digests, sketch_bytes)
    tails = prefixes.where("NOT shared")
    candidates = prefixes.where("shared").unionByName(_root_prefixes(prefixes))
    grouped = checkpoint_to_parquet(
        _grouped(candidates, tails.where("parent_shared"), digests.lopsided), "nodes"
    )
    return PrefixTrie(
        grouped, tails, prefixes.where("last").select("conv_id", "prefix", "shared")
    )


def _flag_shared_prefixes(prefixes: Prefixes, sketch_bytes: int) -> DataFrame:
    """Flag whether each prefix and its parent may be shared. Descendants of a unique prefix are also unique."""
    sketch = build_count_min_sketch(
        prefixes.rows.select("prefix"), prefixes.count, sketch_bytes
    )
    worker_sketch = WorkerSingleton(prefixes.rows.sparkSession, CountMinSketch, *sketch)

    @arrow_udf("boolean")
    def may_repeat(digests: pa.Array) -> pa.Array:
        return pa.array(worker_sketch.get().may_repeat(digests))

    flagged = prefixes.rows.withColumns(
        {"shared": may_repeat("prefix"), "parent_shared": may_repeat("parent")}
    )
    parent_shared = col("parent_shared") | (col("depth") == 1)
    shared = col("shared") & parent_shared | (col("depth") == 0)
    return checkpoint_to_parquet(
        flagged.withColumns({"shared": shared, "parent_shared": parent_shared}), "trie"
    )


def _root_prefixes(prefixes: DataFrame) -> DataFrame:
    """Return an empty-prefix row for each conversation that has at least one turn."""
    root_columns = dict.fromkeys(("depth", "chars"), lit(0).cast("long")) | {
        "prefix": lit(EMPTY_PREFIX)
    }
    return prefixes.where("depth = 1").withColumns(
        root_columns | {"last": lit(False), "shared": lit(True)}
    )


def _grouped(
    candidates: DataFrame, tail_roots: DataFrame, is_skewed: bool
) -> DataFrame:
    """Aggregate potentially shared prefixes into nodes. ``tail_roots`` holds the first prefix of each tail."""
    node_owners = candidates.groupBy("prefix", "depth", "parent_chars")
    node_owners = node_owners.agg(
        F.min("conv_id").alias("conv_id"), bool_and("last").alias("childless")
    )
    ownership = (
        node_owners.selectExpr(
            "conv_id", "depth", "parent_chars AS reused", "childless AS has_leaf"
        )
        .union(tail_roots.selectExpr("conv_id", "depth", "parent_chars", "true"))
        .union(candidates.where("last").selectExpr("conv_id", "NULL", "chars", "false"))
    )
    # Per conversation: the depth of its first owned node, the code points before that node, and whether it owns a leaf.
    conv_stats = ownership.groupBy("conv_id").agg(
        F.min("depth").alias("owns_from"),
        F.min("reused").alias("reused"),
        bool_or("has_leaf").alias("has_leaf"),
    )
    join = salted_join if is_skewed else DataFrame.join
    return (
        join(candidates, conv_stats.hint("merge"), ["conv_id"])
        .groupBy("prefix", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            count_if(~col("last") & (col("owns_from") <= col("depth") + 1)).alias(
                "n_children"
            ),
            count_if("has_leaf").alias("n_leaves"),
            F.sum(greatest(col("reused") - col("parent_chars"), lit(0))).alias(
                "saved_chars"
            ),
            count_if("last").alias("n_ends"),
            F.min(when(col("last"), col("conv_id"))).alias("first_end"),
        )
    )


def _build_singleton_nodes(tails: DataFrame) -> DataFrame:
    return tails.selectExpr(
        "prefix",
        "parent",
        "depth",
        "conv_id",
        "1L AS n_convs",
        "if(last, 0L, 1L) AS n_children",
        "1L AS n_leaves",
        "0L AS saved_chars",
        "if(last, 1L, 0L) AS n_ends",
        "if(last, conv_id, NULL) AS first_end",
    )


def _hash_lists(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each prefix's id chunks. Chunks must be sorted and may span any number of batches."""
    current_prefix, hasher = None, None
    for batch in batches:
        completed = []
        for prefix, chunks in groupby(
            zip(*batch.to_pydict().values()), key=itemgetter(0)
        ):
            if prefix == current_prefix:
                hasher.update(b",")
            else:
                completed += (
                    [{"prefix": current_prefix, "ends_sha256": hasher.hexdigest()}]
                    if hasher
                    else []
                )
                current_prefix, hasher = prefix, hashlib.sha256()
            hasher.update(",".join(ids for _, ids in chunks).encode())
        if completed:
            yield pa.RecordBatch.from_pylist(completed)
    if hasher:
        yield pa.record_batch(
            {"prefix": [current_prefix], "ends_sha256": [hasher.hexdigest()]}
        )
