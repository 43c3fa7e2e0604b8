"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from quillcast.operators.joins import salted_join
from quillcast.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` for each non-root node, where the root is the component's smallest id.

    ``pairs`` is an edge list with two id columns. In each iteration, a node takes its smallest neighbour as its parent
    and links to its grandparent (pointer jumping), while its other edges move to the parents. This halves every path,
    preserves connectivity and never adds a row. Iteration stops once the graph is a star forest.
    """
    edges = _build_edges(pairs, *map(col, pairs.columns))
    while not _is_star_forest(edges):
        # Materialize first: if the join shared a stage with this aggregate, AQE could not split a large, skewed star.
        parents = materialize(edges.groupBy("high").agg(F.min("low")))
        with_parents = salted_join(
            edges, parents.toDF("low", "low_parent"), ["low"], "left"
        )
        with_parents = with_parents.join(
            parents.toDF("high", "high_parent").hint("merge"), "high"
        )
        src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        edges = _build_edges(with_parents, src, coalesce("low_parent", "low"))
    return edges.toDF("doc_id", "component_id")


def _build_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = pairs.where(src != dst).select(
        greatest(src, dst).alias("high"), least(src, dst).alias("low")
    )
    return materialize(edges.distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    nodes = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes.where("is_high = 1 AND links > 1").count() == 0
